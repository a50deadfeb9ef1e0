"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve the input schema. See the operator docstrings
for how nulls, duplicates and other edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from firmroll.llm import decontamination, line_dedup, near_dedup, packing, quality
from firmroll.llm.corpus import read_texts
from firmroll.llm.vocabulary import read_vocabulary
from firmroll.sources.storage import join, scratch_path
from firmroll.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a model fit on ``labels``; keep all if there are none."""
    return quality.filter_by_quality_score(
        docs, quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents, and documents containing only such lines."""
    return line_dedup.strip_boilerplate(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster with five-word shingle similarity of at least 80%."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a ``benchmark`` item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packing.pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    Each stage writes to a subdirectory of ``output_dir`` named after it, which must not exist yet.
    Without ``output_dir``, results stay in the shared scratch directory until the session ends.
    """
    base_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(join(base_dir, name))
        docs = spark.read.schema(result_df.schema).parquet(join(base_dir, name))
    return docs

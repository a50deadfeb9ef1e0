"""Relational data mart built from the gold layer, for querying by place name or any activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.functions.activities import all_codes
from firmroll.operators.skew import salted_join

RECORDS = "records"
PLACES = "places"
CODES = "activity_codes"
LINKS = "record_activities"


def add_record_id(gold: DataFrame) -> DataFrame:
    """Add a surrogate ``record_id`` to every row, including duplicates; stable only once stored."""
    return gold.select(F.monotonically_increasing_id().alias("record_id"), "*")


def build_mart_tables(
    records: DataFrame, municipalities: DataFrame, activities: DataFrame
) -> dict[str, DataFrame]:
    """Build place and activity dimensions and the activity bridge table from stored ``records``.

    Places are keyed by (``uf``, ``municipio``), activities by ``cnae``. Lookup misses get null names.
    """
    exploded_code = F.explode(all_codes()).alias("cnae")
    bridge = records.select("record_id", "cnae_fiscal_principal", exploded_code)
    places = records.select("uf", "municipio").distinct()
    codes = bridge.select("cnae").distinct()
    is_primary = F.col("cnae").eqNullSafe(F.col("cnae_fiscal_principal"))
    return {
        PLACES: places.join(
            municipalities.select("municipio", "nome"), "municipio", "left"
        ),
        CODES: codes.join(activities.select("cnae", "descricao"), "cnae", "left"),
        LINKS: bridge.select("record_id", "cnae", is_primary.alias("is_primary")),
    }


def denormalize_mart(tables: dict[str, DataFrame]) -> DataFrame:
    """Join the mart tables into one row per record and code; records without codes keep one row."""
    record_columns = (
        "cnpj_completo",
        "nome_fantasia",
        "data_abertura",
        "ativo",
        "uf",
        "municipio",
    )
    records = tables[RECORDS].select("record_id", *record_columns)
    record_places = salted_join(records, tables[PLACES], ["uf", "municipio"])
    record_activities = salted_join(tables[LINKS], tables[CODES], ["cnae"])
    joined = record_places.join(record_activities, "record_id", "left")
    return joined.select(*record_columns, "nome", "cnae", "descricao", "is_primary")

"""Aggregate establishments by geography, company and address."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.measures import count_rows, is_active, sum_columns
from firmroll.functions.text import is_full_match, collapse_whitespace
from firmroll.operators.skew import per_key
from firmroll.operators.windows import Windows
from firmroll.schema import HEAD_OFFICE

_AREA_KEY = ("geo_level", "uf", "municipio")


def aggregate_by_geography(df: DataFrame, municipalities_df: DataFrame) -> DataFrame:
    """Compute establishment and company counts and active share by municipality, state and country.

    Rows are shuffled by company once for all three levels, so no single task gets a whole area.
    """
    locations_df = df.select(
        "cnpj_basico", "uf", "municipio", is_active().alias("is_active")
    )
    areas_df = (
        per_key(locations_df, ["cnpj_basico"], _aggregate_company_areas)
        .groupBy(*_AREA_KEY)
        .agg(count_rows().alias("companies"), *sum_columns("establishments", "active"))
    )
    level = F.col("geo_level")
    establishments = F.col("establishments")
    parent_window = Window.partitionBy(
        level, F.when(level == "municipality", F.col("uf"))
    )
    return areas_df.join(
        municipalities_df.select("municipio", "nome"), "municipio", "left"
    ).select(
        *_AREA_KEY,
        "nome",
        "establishments",
        "companies",
        "active",
        (F.col("active") / establishments).alias("active_share"),
        F.when(
            level != "country",
            establishments / F.sum(establishments).over(parent_window),
        ).alias("parent_share"),
    )


def aggregate_by_company(gold_df: DataFrame) -> DataFrame:
    """Summarize each company's establishments, head offices, states and earliest opening date.

    ``head_uf`` is the state of the head office with the lowest establishment number.
    """
    establishment_no = F.col("cnpj_ordem")
    is_head_office = F.col("is_head")
    first_head_office = F.min(
        F.when(
            is_head_office, F.struct(establishment_no.isNull(), establishment_no, "uf")
        )
    )

    def aggregate_companies(df: DataFrame, windows: Windows) -> DataFrame:
        return df.groupBy("cnpj_basico").agg(
            count_rows().alias("row_count"),
            windows.count_distinct(establishment_no).alias("establishments"),
            windows.count_distinct(F.when(F.col("ativo"), establishment_no)).alias(
                "active_establishments"
            ),
            windows.count_distinct(F.when(is_head_office, establishment_no)).alias(
                "head_offices"
            ),
            windows.count_distinct("uf").alias("states"),
            F.min("data_abertura").alias("first_opening"),
            first_head_office["uf"].alias("head_uf"),
        )

    head_office_flag = (F.col("identificador_matriz_filial") == HEAD_OFFICE).alias(
        "is_head"
    )
    projected_df = gold_df.select(
        "cnpj_basico",
        establishment_no,
        "uf",
        "ativo",
        "data_abertura",
        head_office_flag,
    )
    return per_key(projected_df, ["cnpj_basico"], aggregate_companies)


def shared_addresses(df: DataFrame) -> DataFrame:
    """Return numbered street addresses where at least two companies are active."""
    has_address = is_full_match("numero", r"(?!0+\z)[0-9]+") & (
        F.ltrim("logradouro") != ""
    )
    street = F.upper(collapse_whitespace("logradouro")).alias("street")
    locations_df = df.filter(is_active() & has_address).select(
        "municipio", street, "numero", "cnpj_basico", "cnae_fiscal_principal"
    )

    def aggregate_addresses(df: DataFrame, windows: Windows) -> DataFrame:
        return df.groupBy(*windows.keys).agg(
            windows.count_distinct("cnpj_basico").alias("companies"),
            count_rows().alias("establishments"),
            windows.count_distinct("cnae_fiscal_principal").alias("activities"),
        )

    addresses_df = per_key(
        locations_df, ["municipio", "street", "numero"], aggregate_addresses
    )
    return addresses_df.filter(F.col("companies") >= 2)


def _aggregate_company_areas(located: DataFrame, windows: Windows) -> DataFrame:
    """Return one row per company and area in which it has establishments."""
    uf = F.col("uf")
    municipality = F.col("municipio")
    null_string = F.lit(None).cast("string")
    grouping_sets = [
        (F.lit("municipality"), uf, municipality),
        (F.lit("state"), uf, null_string),
        (F.lit("country"), null_string, null_string),
    ]
    area_structs = (
        F.struct(*(col.alias(name) for col, name in zip(cols, _AREA_KEY)))
        for cols in grouping_sets
    )
    return (
        located.select(*windows.keys, "is_active", F.inline(F.array(*area_structs)))
        .groupBy(*windows.keys, *_AREA_KEY)
        .agg(
            count_rows().alias("establishments"),
            F.count_if("is_active").alias("active"),
        )
    )

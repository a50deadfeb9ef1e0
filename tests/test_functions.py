"""Test column expressions against hand-computed results."""

from datetime import date

from pyspark.sql import functions as F

from firmroll.functions import activities, contacts, dates, identifiers, text
from firmroll.functions.measures import records_per_second
from tests.compare import collect_rows
from tests.tables import create_input_df, record


def apply_to_values(spark, column_fn, values):
    """Apply a column function to each string and return an input-to-result mapping."""
    df = create_input_df(spark, "activities", [{"cnae": value} for value in values])
    return dict(df.select("cnae", column_fn(F.col("cnae"))).collect())


def test_parses_only_valid_eight_digit_dates(spark):
    invalid_dates = [
        "0",
        "00000000",
        "00000101",
        "20121301",
        "20130229",
        "",
        "20120301 ",
        None,
    ]
    expected = {
        "20120229": date(2012, 2, 29),
        "00010101": date(1, 1, 1),
        "15821010": date(1582, 10, 10),
        **dict.fromkeys([*invalid_dates, "201203011", "2012-03-01", "20120301\n"]),
    }
    assert apply_to_values(spark, dates.compact_date, expected) == expected


def test_age_uses_365_day_years(spark):
    def compute_age(date_col):
        return dates.age_in_years(dates.compact_date(date_col), date(2025, 11, 28))

    expected = {
        "20120301": 13,
        "20211129": 4,
        "20251128": 0,
        "20251129": -1,
        "20300101": -5,
    }
    assert apply_to_values(spark, compute_age, expected) == expected


def test_full_identifier_skips_null_parts(spark):
    rows = [
        record(12),
        record(cnpj_basico="1", cnpj_ordem=None, cnpj_dv="3"),
        record(cnpj_basico=None, cnpj_ordem=None, cnpj_dv=None),
    ]
    result_df = create_input_df(spark, "establishments", rows).select(
        identifiers.full_identifier(), identifiers.is_well_formed()
    )
    assert dict(result_df.collect()) == {"00000012000136": True, "13": False, "": False}


def test_check_digits_follow_the_modulo_11_rule(spark):
    def compute_expected_cnpj(digits):
        for weights in identifiers.CHECK_WEIGHTS:
            remainder = (
                sum(int(digit) * weight for digit, weight in zip(digits, weights)) % 11
            )
            digits += str(0 if remainder < 2 else 11 - remainder)
        return int(digits)

    df = spark.range(0, 10**12, 3_999_999_979).withColumn("full", F.col("id"))
    for weights in identifiers.CHECK_WEIGHTS:
        df = df.withColumn(
            "full", identifiers.append_check_digit(F.col("full"), weights)
        )
    assert compute_expected_cnpj("112223330001") == 11222333000181
    assert all(
        row["full"] == compute_expected_cnpj(f"{row['id']:012d}")
        for row in collect_rows(df)
    )


def test_activity_codes_are_validated_and_deduplicated(spark):
    raw_codes = " 4711301 ,5611201,,471130,47113011,4711301,x"
    df = create_input_df(
        spark, "establishments", [record(cnae_fiscal_secundaria=raw_codes)]
    )
    codes, items = df.select(
        activities.all_codes(), activities.secondary_items()
    ).first()
    assert codes == ["5611201", "4711301"]
    assert items == ["4711301", "5611201", "471130", "47113011", "x"]


def test_normalizes_trade_names(spark):
    expected = {
        " pão\N{NO-BREAK SPACE}  bom ": "PÃO BOM",
        "a\tb": "A\tB",
        "  ": None,
        None: None,
    }
    assert apply_to_values(spark, contacts.trade_name, expected) == expected


def test_normalizes_postal_codes(spark):
    expected = {
        "01310-100": "01310100",
        "1310100": "01310100",
        "0000000": None,
        "131010": None,
    }
    assert apply_to_values(spark, contacts.postal_code, expected) == expected


def test_normalizes_phone_numbers(spark):
    def parse_phone(phone_col):
        return contacts.normalize_phone(
            F.substring_index(phone_col, "/", 1), F.substring_index(phone_col, "/", -1)
        )

    expected = {
        "(011)/5555-0100": "1155550100",
        "11/955550100": "11955550100",
        **dict.fromkeys(["01/55550100", "111/55550100", "11/00000000", "11/5550100"]),
    }
    assert apply_to_values(spark, parse_phone, expected) == expected


def test_normalizes_email_addresses(spark):
    invalid_emails = [
        "@example.com",
        "a.b@example",
        "a@b@example.com",
        "a b@example.com",
    ]
    expected = {" Ana@Example.com ": "ana@example.com", **dict.fromkeys(invalid_emails)}
    assert apply_to_values(spark, contacts.email, expected) == expected


def test_repairs_mojibake_and_preserves_valid_accents(spark):
    # The first value is intentional mojibake.
    expected = {"pÃ£o": "pão", "SÃO JOÃO": "SÃO JOÃO", "Ã€": "Ã€", "pao": "pao"}
    assert apply_to_values(spark, text.ungarbled, expected) == expected


def test_normalizes_words_and_removes_only_whole_stop_words(spark):
    expected = {
        "Pão de Açúcar": ["PAO", "ACUCAR"],
        "dente-de,cidade": ["DENTE", "CIDADE"],
        "": [],
    }
    assert (
        apply_to_values(
            spark, lambda name: text.normalize_words(name, ["DE"]), expected
        )
        == expected
    )


def test_throughput_requires_positive_count_and_duration(spark):
    cases = [(10, 4), (0, 4), (None, 4), (10, 0), (10, -1)]
    rates_df = spark.range(1).select(
        [records_per_second(F.lit(n).cast("bigint"), F.lit(s)) for n, s in cases]
    )
    assert tuple(rates_df.first()) == (2.5, None, None, None, None)

"""Test connected components, contact clustering and business entity resolution."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from firmroll.operators import linkage
from firmroll.operators.graph import connected_components
from firmroll.operators.skew import HOT_KEY_ROWS_CONF
from firmroll.plans.linkage import resolve_same_business
from tests.compare import collect_rows, collect_sorted_values
from tests.tables import create_input_df, read_rows, record, write_tables


def groups_by_brute_force(edges):
    group_by_node = {}
    for a, b in edges:
        merged = group_by_node.get(a, {a}) | group_by_node.get(b, {b})
        group_by_node.update(dict.fromkeys(merged, merged))
    groups = ((node, min(group), len(group)) for node, group in group_by_node.items())
    return sorted(group for group in groups if group[2] > 1)


def make_establishment(company, name, **fields):
    address = {"logradouro": "DAS ACÁCIAS", "numero": "12", "cep": "01310100"}
    return record(company, nome_fantasia=name, **{**address, **fields})


@pytest.mark.parametrize("hot_key_rows", [40, 20_000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, setting, hot_key_rows
):
    setting(HOT_KEY_ROWS_CONF, hot_key_rows)
    rng = Random(0)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 350)),
        (5, 5),
        (-1, -1),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    table = pa.table(list(zip(*edges)), names=["a", "b"])
    components_df = connected_components(spark.createDataFrame(table))
    assert collect_sorted_values(
        components_df, "node", "component", "size"
    ) == groups_by_brute_force(edges)


def test_contacts_link_transitively_unless_shared_by_too_many_companies(spark):
    rows = [
        record(1, correio_eletronico=" Ana@example.com"),
        record(2, correio_eletronico="ana@example.com"),
        record(2, ddd_1="11", telefone_1="55550100"),
        record(3, ddd_1="11", telefone_1="55550100"),
        record(4, ddd_1="1", telefone_1="155550100"),
        *(
            record(100 + n % 20, correio_eletronico="twenty@example.com")
            for n in range(30)
        ),
        *(record(200 + n, correio_eletronico="more@example.com") for n in range(21)),
    ]
    groups_df = linkage.contact_groups(create_input_df(spark, "establishments", rows))
    sizes = {
        int(group): size
        for group, size in collect_sorted_values(groups_df, "group_id", "group_size")
    }
    assert sizes == {1: 3, 4: 1, 100: 20, **dict.fromkeys(range(200, 221), 1)}


@pytest.mark.parametrize("hot_key_rows", [2, 20_000])
def test_matches_spelling_variants_but_not_neighbours_or_branches(
    spark, setting, hot_key_rows
):
    setting(HOT_KEY_ROWS_CONF, hot_key_rows)
    # These names are synthetic, with intentional typos and mojibake.
    matching_rows = [
        make_establishment(1, "PADARIA SÃO BENTO"),
        make_establishment(2, "padaria  sao bento ltda"),
        make_establishment(
            3, "NOVA PADARIA SÃO BENTO", logradouro="R. Acacias", cep=None
        ),
        make_establishment(4, "PADRIA SÃO BENTO", logradouro=None, cep="1310-100"),
        make_establishment(5, "SÃO BENTO, PADARIA", numero="012"),
        make_establishment(6, "Padaria SÃ£o Bento"),
        make_establishment(7, "PADARIA SÃO BENTU"),
    ]
    non_matching_rows = [
        make_establishment(11, "PADARIA SANTA RITA"),
        make_establishment(12, "PADARIA SÃO BENTO", numero="14"),
        make_establishment(13, "PADARIA SÃO BENTO", municipio="0002"),
        make_establishment(
            14, "PADARIA SÃO BENTO", logradouro="DO PORTO", cep="02020020"
        ),
        *(
            make_establishment(15, "OFICINA DO BECO", cnpj_ordem=branch)
            for branch in ("0001", "0002")
        ),
        *(
            make_establishment(company, f"CONSULTÓRIO {company}")
            for company in (16, 17)
        ),
        *(
            make_establishment(20 + n, name)
            for n, name in enumerate([None, "", "SEM_NOME"] * 2)
        ),
    ]
    entities_df = linkage.resolve_business_entities(
        create_input_df(
            spark,
            "establishments",
            matching_rows + matching_rows[:1] + non_matching_rows,
        )
    )
    assert collect_sorted_values(
        entities_df, "cnpj_basico", "business_id", "establishments", "companies"
    ) == [(row["cnpj_basico"], "00000001-0001-36", 7, 7) for row in matching_rows]


def test_matches_are_validated_by_name_and_address(spark):
    cases = {
        "short name": (True, ("BAR LUIZ", {}), ("BAR LUIS", {})),
        "street slip": (
            True,
            ("ÓTICA SOL", {}),
            ("OTICA SOL", {"logradouro": "DAS ACASIAS", "cep": None}),
        ),
        "no number": (True, ("OTICA SOL", {}), ("OTICA SOL", {"numero": None})),
        "same letter": (
            True,
            ("OTICA SOL", {"numero": "12A"}),
            ("OTICA SOL", {"numero": "12-a"}),
        ),
        "other letter": (
            False,
            ("OTICA SOL", {"numero": "12A"}),
            ("OTICA SOL", {"numero": "12B"}),
        ),
        "blocks": (False, ("CONDOMINIO BLOCO B", {}), ("CONDOMINIO BLOCO C", {})),
        "vowel blocks": (False, ("CONDOMINIO BLOCO A", {}), ("CONDOMINIO BLOCO E", {})),
        "too short": (False, ("LUA", {}), ("LUZ", {})),
        "praise": (
            False,
            ("PADARIA NOVA", {"numero": "S/N"}),
            ("PADARIA BOA", {"numero": "S/N", "logradouro": "DO PORTO"}),
        ),
        "chain": (
            False,
            *(("OTICA SOL", {"numero": number}) for number in ("1", "900", None)),
        ),
    }
    rows = [
        make_establishment(company, name, cnpj_ordem=case, municipio=case, **fields)
        for case, (_, *establishments) in cases.items()
        for company, (name, fields) in enumerate(establishments)
    ]
    entities_df = linkage.resolve_business_entities(
        create_input_df(spark, "establishments", rows)
    )
    assert set(collect_sorted_values(entities_df, "cnpj_ordem")) == {
        case for case in cases if cases[case][0]
    }


def test_precision_and_recall_with_injected_typos_and_hard_negatives(spark):
    rng, rows = Random(0), []

    def generate_word():
        return "".join(rng.choice("BCDLMNRST") + rng.choice("AEIOU") for _ in range(3))

    def inject_typo(text):
        index = rng.choice([i for i, letter in enumerate(text) if letter != " "])
        return text[:index] + rng.choice(["", "Z", text[index] * 2]) + text[index + 1 :]

    streets = [f"{generate_word()} {generate_word()}" for _ in range(10)]
    for business in range(300):
        name = f"{rng.choice(['BAR', 'PADARIA'])} {generate_word()}"
        street_index = business % 10
        address = {
            "logradouro": streets[street_index],
            "numero": str(business + 1),
            "cep": f"0131010{street_index // 2}",
        }
        corrupted_fields = rng.choice(
            [
                {"nome_fantasia": inject_typo(name)},
                {"logradouro": inject_typo(streets[street_index]), "cep": None},
                {
                    "nome_fantasia": inject_typo(name),
                    "logradouro": inject_typo(streets[street_index]),
                },
                {"nome_fantasia": inject_typo(name), "numero": None},
            ]
        )
        hard_negatives = [
            {"nome_fantasia": f"{name.split()[0]} {generate_word()}"},
            {"nome_fantasia": f"{name} II"},
            {"logradouro": streets[street_index ^ 1], "numero": "S/N"},
        ]
        for variant, overrides in enumerate([{}, corrupted_fields, *hard_negatives]):
            rows.append(
                make_establishment(10 * business + variant, name, **address) | overrides
            )

    groups = defaultdict(list)
    for row in collect_rows(
        linkage.resolve_business_entities(
            create_input_df(spark, "establishments", rows)
        )
    ):
        groups[row["business_id"]].append(int(row["cnpj_basico"]))
    predicted_pairs = {
        pair for members in groups.values() for pair in combinations(sorted(members), 2)
    }
    true_positives = len(
        predicted_pairs
        & {(10 * business, 10 * business + 1) for business in range(300)}
    )
    assert true_positives >= 0.98 * 300 and true_positives >= 0.98 * len(
        predicted_pairs
    )


def test_detects_misspelled_duplicates_in_realistic_data(spark, small_tables, tmp_path):
    rng = Random(0)
    rows = read_rows(small_tables, "establishments")
    required_cols = ("cnpj_basico", "uf", "municipio", "logradouro", "nome_fantasia")
    originals = [
        row
        for row in rows
        if all(map(row.get, required_cols)) and len(row[required_cols[-1]]) > 12
    ]
    duplicates = []
    for i, row in enumerate(originals):
        # Duplicate the row under a synthetic ID, dropping one character from its name.
        name = row["nome_fantasia"].lower()
        typo_index = rng.randrange(len(name))
        misspelled = name[:typo_index] + name[typo_index + 1 :]
        duplicates.append(
            {**row, "cnpj_basico": f"copy{i}", "nome_fantasia": misspelled}
        )

    entities_df = resolve_same_business(
        spark, write_tables(tmp_path, establishments=rows + duplicates)
    )
    matched_rows = [
        row
        for row in collect_rows(entities_df)
        if row["cnpj_basico"].startswith("copy")
    ]
    assert len(matched_rows) >= 0.97 * len(duplicates) > 100
    assert sum(row["companies"] == 2 for row in matched_rows) >= 0.9 * len(matched_rows)


def test_empty_input_returns_no_entities(spark, empty_tables):
    assert collect_rows(resolve_same_business(spark, empty_tables)) == []

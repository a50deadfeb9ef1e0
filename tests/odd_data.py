"""Small input tables in which nearly every row is an edge case.

All values are synthetic, and the mis-encoded and malformed ones are intentional. The data is
skewed: one identifier has a third of the records, and one feed has most of the stage attempts.
"""

import math
from datetime import datetime, timedelta
from random import Random

from firmroll.schema import COLUMNS, STAGES
from tests.tables import JUNE, file_lines, landed_archive_row, make_zip

_DATES = [
    *(
        "20120301",
        "20130301",
        "20120229",
        "20150531",
        "20240531",
        "20240601",
        "20250531",
    ),
    *(
        "20251128",
        "20251129",
        "20300101",
        "00010101",
        "15821010",
        "99991231",
        "19991231",
    ),
    *(
        None,
        "",
        "0",
        "00000000",
        "00000101",
        "20190229",
        "20121301",
        "2012-03-01",
        "20120301 ",
    ),
    *("20120301\n", "+2012301", "２０１２０３０１"),
]
_CODES = ["5611201", "5620104", "4711301", "0111301", "9999999"]
_LONG_LIST = ",".join(f"{7000000 + number}" for number in range(140))
_TEXTS = [
    *(
        None,
        None,
        None,
        "",
        " ",
        "  x  ",
        "X",
        "x",
        "NAO_INFORMADO",
        "SEM_NOME",
        "null",
        "\t",
    ),
    *(
        "pão, café",
        "PÃ£O",
        'o "melhor"',
        "a\\b\\",
        "dois\nandares",
        "fim\r\n",
        "a;b",
        "#1",
    ),
    *("\N{NO-BREAK SPACE}bar \N{NO-BREAK SPACE} do  zé", "\U0001f600", "￮", "d'água"),
]
_VALUES = {
    "cnpj_basico": [
        None,
        "",
        "123",
        " 0000001",
        *(f"{number:08d}" for number in range(40)),
    ],
    "cnpj_ordem": ["0001"] * 6 + ["0002", "0002", "1", "", None],
    "cnpj_dv": ["91"] * 4 + ["36", "36", "80", "9", None],
    "identificador_matriz_filial": ["1", "1", "2", "01", None],
    "situacao_cadastral": ["02"] * 4
    + ["08"] * 3
    + ["01", "04", "2", "02 ", "", None, None],
    "data_situacao_cadastral": _DATES,
    "data_inicio_atividade": _DATES,
    "cnae_fiscal_principal": [
        *_CODES,
        *_CODES,
        None,
        "",
        "111301",
        "5611201 ",
        "5611-2/01",
    ],
    "cnae_fiscal_secundaria": [
        *(
            None,
            None,
            "",
            ",",
            " , ",
            "5611201",
            "4711301,4711301",
            " 5620104 ,,0111301, ",
        ),
        *(
            "56112011,561120,x5611201",
            "4711301 5611201",
            "5611201\n",
            "9999999,\t5611201",
        ),
    ],
    "logradouro": [
        None,
        "",
        "  ",
        "DAS FLORES",
        " das  flores ",
        "SÃO JOÃO",
        "são joão",
    ],
    "numero": [None, "", "S/N", "0", "00", "12", "12", "12", "012", "12 ", "12A"],
    "cep": [
        None,
        "",
        "01310100",
        "1310100",
        "01310-100",
        "00000000",
        "0000000",
        "013101000",
    ],
    "uf": ["SP"] * 5
    + ["RJ", "RJ", "sp", "SP ", "", "NAO_INFORMADO", 'a/b=%,"', "\n", None],
    "municipio": ["0001"] * 5 + ["0002", "0002", "0003", "1", "", "5611201", None],
    "ddd_1": [None, "", "11", "011", "(21)", "1", "00"],
    "telefone_1": [None, "", "00000000", "1234", "9 5555-0100"]
    + [f"5555{number:04d}" for number in range(300)],
    "correio_eletronico": [
        None,
        "",
        "@",
        "a@b",
        "a@@b.example",
        "a b@c.example",
        "@x.example",
    ]
    + ["none@example.com", " NONE@example.com "] * 10
    + [f"firma{number}@example.com" for number in range(300)],
}


def tables(seed=0):
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    establishments = [_random_record(rng) for _ in range(400)]
    establishments[0].update(
        cnae_fiscal_secundaria=_LONG_LIST, cnpj_basico="7", uf="SP", municipio="1"
    )
    return {
        "establishments": _with_duplicates(rng, establishments),
        "establishment_updates": _with_duplicates(
            rng, [_random_update(rng, n) for n in range(300)]
        ),
        "bronze_lines": _random_bronze_lines(rng),
        "landed_archives": _archives(rng),
        "stage_runs": _with_duplicates(rng, _random_attempts(rng)),
        "municipalities": [
            {"municipio": "0001", "nome": "Vila Um", "uf": "SP"},
            {"municipio": "0002", "nome": "Vila Um", "uf": "RJ"},
        ],
        "activities": [
            {"cnae": code, "descricao": f"Ramo {code}"} for code in _CODES[:4]
        ],
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[-1:] * 10
    return rng.sample(rows, len(rows))


def _random_record(rng):
    row = {name: rng.choice(_VALUES.get(name, _TEXTS)) for name in COLUMNS}
    if rng.random() < 1 / 3:
        row.update(cnpj_basico="00000000", cnpj_ordem="0001", cnpj_dv="91")
    return row


def _random_update(rng, index):
    epsilon = timedelta(microseconds=1)
    extracted_at = (
        JUNE
        + timedelta(days=rng.choice([0, 1, 30, 92, 122, 155]))
        - epsilon * (index % 3 == 0)
    )
    delay = rng.choice(
        [-epsilon, timedelta(hours=24), timedelta(hours=24) + epsilon, timedelta(40)]
    )
    update_id = (index * 7919) % 1009 - 500
    timestamps = {"extracted_at": extracted_at, "received_at": extracted_at + delay}
    return {"update_id": update_id, **timestamps, **_random_record(rng)}


def _fields(rng):
    values = [
        (value or "").encode("latin-1", "ignore")
        for value in _random_record(rng).values()
    ]
    fields = [value.decode("latin-1") for value in values]
    return rng.choice(
        [fields] * 7 + [fields[:21], fields[:3], [*fields, ""], [*fields, "x"]]
    )


def _random_comma_line(rng):
    def format_field(field):
        field = field.replace("\n", "").replace("\r", "").replace("\\", "")
        # Parsing a field with both doubled quotes and a comma is undefined in this CSV dialect.
        escaped_quote = '\\"' if "," in field else rng.choice(['\\"', '""'])
        if "," in field or rng.random() < 0.5:
            return '"' + field.replace('"', escaped_quote) + '"'
        return field

    line = ",".join(map(format_field, _fields(rng)))
    return rng.choice([line] * 12 + [line + ',"left, open', "", " \t ", ","])


def _random_semicolon_text(rng):
    records = (
        ";".join('"' + field.replace('"', '""') + '"' for field in _fields(rng))
        + rng.choice(["", "", "", "\n"])
        for _ in range(40)
    )
    return "\n".join(records)


def _random_bronze_lines(rng):
    lines = file_lines("blank.csv", "", " ") + file_lines(
        "other.csv", "", "1,2,3", "4,5,6"
    )
    for name, count in {
        "a.csv": 120,
        "b c.csv": 40,
        "C.CSV": 5,
        "d.csv.tmp": 5,
    }.items():
        lines += file_lines(name, *(_random_comma_line(rng) for _ in range(count)))
    for name in ("e.dsv", "f.dsv", "G.DSV"):
        lines += file_lines(name, *_random_semicolon_text(rng).split("\n"))
    return rng.sample(lines, len(lines))


def _archives(rng):
    def make_csv_text(line_ending):
        return line_ending.join(_random_comma_line(rng) for _ in range(15))

    valid_zip = make_zip(
        ("a.csv", make_csv_text("\n") + "\n"),
        ("a.csv", make_csv_text("\r\n")),
        ("notes.txt", "olá"),
    )
    return [
        landed_archive_row("one.zip", valid_zip),
        landed_archive_row(
            "two.zip",
            make_zip(
                ("../a.csv", make_csv_text("\n")), ("in/", ""), ("in/empty.csv", "")
            ),
        ),
        landed_archive_row("cut.zip", valid_zip[:-9]),
        landed_archive_row("page.zip", b"<html>Not found</html>"),
        landed_archive_row("nothing.zip", make_zip()),
        landed_archive_row("later.zip.download", valid_zip),
    ]


def _random_attempts(rng):
    rows = []
    for run_id in range(40):
        feed = rng.choice(["main", "main", "main", "MAIN", ""])
        for task in rng.sample([*STAGES, "monitorar"], rng.choice([1, 5, 7, 7])):
            for try_number in rng.sample([1, 2, 3, 5], rng.choice([1, 1, 2, 3])):
                attempt_key = {
                    "run_id": run_id,
                    "feed": feed,
                    "task": task,
                    "try_number": try_number,
                }
                rows.append({**attempt_key, **_random_metrics(rng)})
    return rows


def _random_metrics(rng):
    # 02:30 on the first day falls in the DST gap in time zones that spring forward on that date.
    start = datetime(2025, 3, 9, 2, 30) + timedelta(days=rng.randrange(45))
    seconds = rng.choice(
        [None, None, 0, -2.5, 0.000001, 0.1, 0.1, 0.3, 7, 7, 21, 90_000]
    )
    cpu_values = [None, 0.0, 12.5, 12.5, 99.9, 99.9, math.nan]
    memory_values = [None, 0, 2**20, 3 * 2**30, 2**63 - 1, -(2**62)]
    return {
        "inicio": start,
        "fim": None if seconds is None else start + timedelta(seconds=seconds),
        "cpu_inicio": rng.choice(cpu_values[:-1]),
        "cpu_fim": rng.choice(cpu_values),
        "mem_inicio": rng.choice(memory_values),
        "mem_fim": rng.choice(memory_values),
        "registros": rng.choice(
            [None, 0, -1, 1, 500, 1000, 1000, 1000, 1000, 2**63 - 1]
        ),
        "num_partitions": rng.choice([None, 2**31 - 1]),
    }

"""Helpers for building synthetic rows, files and input tables."""

import io
import warnings
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from firmroll.schema import COLUMNS, STAGES

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_MOMENT = pa.timestamp("us")
_RECORD_FIELDS = dict.fromkeys(COLUMNS, _TEXT)

SCHEMAS = {
    "establishments": _RECORD_FIELDS,
    "establishment_updates": {
        "update_id": _LONG,
        "extracted_at": _MOMENT,
        "received_at": _MOMENT,
        **_RECORD_FIELDS,
    },
    "bronze_lines": {"file_name": _TEXT, "line_no": _LONG, "line_bytes": pa.binary()},
    "landed_archives": {
        "archive_name": _TEXT,
        "landed_at": _MOMENT,
        "zip_bytes": pa.binary(),
    },
    "stage_runs": {
        "run_id": _LONG,
        "feed": _TEXT,
        "task": _TEXT,
        "try_number": _INT,
        "inicio": _MOMENT,
        "fim": _MOMENT,
        "cpu_inicio": pa.float64(),
        "cpu_fim": pa.float64(),
        "mem_inicio": _LONG,
        "mem_fim": _LONG,
        "registros": _LONG,
        "num_partitions": _INT,
        "num_cols": _INT,
    },
    "municipalities": {"municipio": _TEXT, "nome": _TEXT, "uf": _TEXT},
    "activities": {"cnae": _TEXT, "descricao": _TEXT},
}

JUNE = datetime(2025, 6, 1)


def record(company=1, **fields):
    """Build a record for an active head office; ``fields`` override the defaults."""
    return {
        **dict.fromkeys(COLUMNS),
        "cnpj_basico": f"{company:08d}",
        "cnpj_ordem": "0001",
        "cnpj_dv": "36",
        "identificador_matriz_filial": "1",
        "situacao_cadastral": "02",
        "data_inicio_atividade": "20120301",
        "cnae_fiscal_principal": "5611201",
        "uf": "SP",
        "municipio": "0001",
        **fields,
    }


def update(update_id, day, company=1, **fields):
    """Build an update extracted ``day`` days after June 1 and received an hour later."""
    extracted_at = JUNE + timedelta(days=day)
    timestamps = {
        "extracted_at": extracted_at,
        "received_at": extracted_at + timedelta(hours=1),
    }
    return {"update_id": update_id, **timestamps, **record(company, **fields)}


def attempt(run_id, seconds=10, **fields):
    """Build a first attempt of the cleaning stage, starting ``run_id`` days after June 1.

    Pass ``seconds=None`` for a failed attempt.
    """
    start = JUNE + timedelta(days=run_id)
    end = None if seconds is None else start + timedelta(seconds=seconds)
    defaults = {
        "feed": "main",
        "task": STAGES[2],
        "try_number": 1,
        "inicio": start,
        "fim": end,
    }
    return {"run_id": run_id, **defaults, **fields}


def csv_line(company=1, **fields):
    """Build a record and format it as an unquoted CSV line."""
    return ",".join(value or "" for value in record(company, **fields).values())


def file_lines(file_name, *lines):
    """Build the ``bronze_lines`` rows for one file."""
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "line_bytes": line.encode("latin-1"),
        }
        for line_no, line in enumerate(lines, 1)
    ]


def make_zip(*members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a ZIP archive built from ``(name, text)`` pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", compression
    ) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, text in members:
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()


def landed_archive_row(name, content):
    """Build a ``landed_archives`` row."""
    return {"archive_name": name, "landed_at": JUNE, "zip_bytes": content}


def create_input_df(spark, table, rows):
    """Create a DataFrame from ``rows`` using the input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def add_table_file(folder, table, rows):
    """Append ``rows`` to a table as a new Parquet file and return the file's path."""
    path = Path(folder, f"{table}.parquet", f"{uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)
    return path


def write_tables(folder, **tables):
    """Write each input table as two Parquet files; omitted tables are written empty."""
    for table in SCHEMAS:
        for start in (0, 1):
            add_table_file(folder, table, tables.get(table, [])[start::2])
    return str(folder)


def read_rows(folder, table):
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table]))

"""The registry's record schema, code values and constants shared across jobs."""

from datetime import date

from pyspark.sql.types import StringType, StructField, StructType

# Columns of an establishment record, in the order the registry publishes them.
COLUMNS = (
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "identificador_matriz_filial",
    "nome_fantasia",
    "situacao_cadastral",
    "data_situacao_cadastral",
    "motivo_situacao_cadastral",
    "nome_cidade_exterior",
    "pais",
    "data_inicio_atividade",
    "cnae_fiscal_principal",
    "cnae_fiscal_secundaria",
    "tipo_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "ddd_1",
    "telefone_1",
    "ddd_2",
    "telefone_2",
    "ddd_fax",
    "fax",
    "correio_eletronico",
    "situacao_especial",
    "data_situacao_especial",
)

# All columns are strings to preserve leading zeros in codes.
RAW_SCHEMA = StructType([StructField(name, StringType()) for name in COLUMNS])

# Composite key: company number, establishment number and check digits.
IDENTIFIER = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")

# A valid record must have a company number, state and municipality.
REQUIRED_COLUMNS = ("cnpj_basico", "uf", "municipio")

# Default values that replace nulls in the clean layer.
NOT_INFORMED = "NAO_INFORMADO"
NO_NAME = "SEM_NOME"
DEFAULTS = {
    "nome_fantasia": NO_NAME,
    "nome_cidade_exterior": NOT_INFORMED,
    "pais": "BRASIL",
    "cnae_fiscal_secundaria": NOT_INFORMED,
    "tipo_logradouro": NOT_INFORMED,
    "complemento": NOT_INFORMED,
    "cep": NOT_INFORMED,
    "ddd_1": NOT_INFORMED,
    "ddd_2": NOT_INFORMED,
    "telefone_2": NOT_INFORMED,
    "ddd_fax": NOT_INFORMED,
    "fax": NOT_INFORMED,
    "correio_eletronico": NOT_INFORMED,
    "situacao_especial": NOT_INFORMED,
    "data_situacao_especial": NOT_INFORMED,
}

# The status column and its codes: void, active, suspended, unfit and closed.
STATUS = "situacao_cadastral"
STATUSES = ("01", "02", "03", "04", "08")
ACTIVE = "02"
CLOSED = "08"

# Brazilian state codes, plus EX for establishments abroad.
STATES = tuple(
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO EX".split()
)

# Value of identificador_matriz_filial for a head office.
HEAD_OFFICE = "1"

# Ordering columns for versions of a record; greater values mean a newer version.
VERSION_COLUMNS = ("extracted_at", "update_id")

# Stage names of the daily job as they appear in the run log, in execution order.
STAGES = (
    "extract_bronze",
    "analisar_qualidade",
    "limpar_dados",
    "transformar_dados",
    "gerar_estatisticas",
    "load_database",
)

# One row per run, stage and attempt. Failed attempts have no end-of-stage metrics.
ATTEMPT_SCHEMA = (
    "run_id bigint, feed string, task string, try_number int, "
    "inicio timestamp_ntz, fim timestamp_ntz, cpu_inicio double, cpu_fim double, "
    "mem_inicio bigint, mem_fim bigint, registros bigint, num_partitions int, num_cols int"
)

# Default dates: the base extract date, the end of the last full quarter, and the as-of date for
# age calculations. They are fixed for reproducibility and can be overridden per job.
EXTRACT_DAY = date(2025, 5, 31)
QUARTER_END = date(2025, 9, 30)
REPORT_DAY = date(2025, 11, 28)

DAYS_PER_YEAR = 365
BYTES_PER_MIB = 1024 * 1024

"""Table schemas for the user job. Names are in Portuguese to match the downstream systems."""

from tallyhouse.sources.datasets import Dataset

# One row per call to the user directory. Status and body are null after a timeout.
RESPONSES = Dataset(
    "user_responses",
    "response_id bigint, fetched_at timestamp_ntz, http_status int, body string",
)

USERS = Dataset(
    "usuarios",
    "id bigint, nome string, email string, idade bigint, genero string, telefone string",
)
USER_DETAIL_COLUMNS = ["nome", "email", "idade", "genero", "telefone"]

# One row per user record ever loaded, not one per company.
COMPANIES = Dataset(
    "empresas",
    "id bigint, usuario_id bigint, nome_empresa string, cargo string, departamento string",
)
JOB_DETAIL_COLUMNS = ["nome_empresa", "cargo", "departamento"]

INDICATORS = Dataset("indicadores", "nm_indicador string, vlr_indicador double")

# Sort keys that define the order in which records are applied.
LOAD_ORDER = ["fetched_at", "response_id", "record_pos"]

"""Table schemas and constants for reconciliation. Findings are in Portuguese, for the team that reads them."""

from tallyhouse.sources.datasets import Dataset

# Labels for the source and its cloud copy, used in table names and reports.
LOCAL, GCP = "local", "gcp"
SEPARATORS = {LOCAL: ";", GCP: ","}

KEY = "id"
INCOME = "amt_income_total"
APPLICATIONS = (
    "id bigint, code_gender string, flag_own_car string, flag_own_realty string, amt_income_total double, "
    "name_income_type string, days_birth bigint, occupation_type string"
)
TABLES = {
    side: Dataset(f"application_record_{side}", APPLICATIONS) for side in (LOCAL, GCP)
}

# One row per physical line of either side's CSV export. Line 1 of each file is its header.
EXPORT_LINES = Dataset(
    "application_csv_lines",
    "file_id bigint, line_no bigint, side string, line_text string",
)

FINDINGS_TABLE = "tb_inconsistencias_aplicacoes"
FINDING_TYPE = "tipo_inconsistencia"
FINDING_KEY = "id_registro"
FINDINGS = (
    "tipo_inconsistencia string, id_registro bigint, descricao string, dados_local string, dados_gcp string, "
    "data_validacao date, data_processamento timestamp"
)

# Finding types, and the description text that follows "Registro ID <id>" for each.
MISSING_IN_TARGET = "AUSENTE_GCP"
MISSING_IN_SOURCE = "AUSENTE_LOCAL"
DIVERGENT = "DIVERGENCIA_VALORES"
DESCRIPTIONS = {
    MISSING_IN_TARGET: "existe no local mas não foi encontrado no GCP",
    MISSING_IN_SOURCE: "existe no GCP mas não foi encontrado no local",
    DIVERGENT: "possui valores divergentes entre local e GCP",
}

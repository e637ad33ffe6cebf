"""File layouts and table schemas. Columns use the registry's original Portuguese names."""

from collections.abc import Iterable, Sequence

# Fields of each registry file type, in file order.
COMPANY_FIELDS = (
    "cnpj_basico",
    "razao_social",
    "natureza_juridica",
    "qualificacao_responsavel",
    "capital_social",
    "porte",
    "ente_federativo",
)
ESTABLISHMENT_FIELDS = (
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "matriz_filial",
    "nome_fantasia",
    "situacao_cadastral",
    "data_situacao",
    "motivo_situacao",
    "cidade_exterior",
    "pais",
    "data_abertura",
    "cnae_fiscal",
    "cnae_secundaria",
    "tipo_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "cod_municipio",
    "ddd_1",
    "telefone_1",
    "ddd_2",
    "telefone_2",
    "ddd_fax",
    "fax",
    "email",
    "situacao_especial",
    "data_situacao_especial",
)
CODE_FIELDS = ("codigo", "descricao")
LAYOUTS = {
    "companies": COMPANY_FIELDS,
    "establishments": ESTABLISHMENT_FIELDS,
    "sectors": CODE_FIELDS,
    "cities": CODE_FIELDS,
    "natures": CODE_FIELDS,
}

# Non-key company fields used by the warehouse.
COMPANY_VALUES = ("razao_social", "natureza_juridica", "capital_social")
# Non-key establishment fields used by the warehouse.
ESTABLISHMENT_VALUES = ("data_abertura", "cnae_fiscal", "cod_municipio")


def project_layout(
    fields: Sequence[str], *selected_fields: str
) -> tuple[str | None, ...]:
    """Return the file layout with unselected fields replaced by None, so readers skip them."""
    return tuple(field if field in selected_fields else None for field in fields)


COMPANY_FIELDS_IN_USE = project_layout(COMPANY_FIELDS, "cnpj_basico", *COMPANY_VALUES)
ESTABLISHMENT_FIELDS_IN_USE = project_layout(
    ESTABLISHMENT_FIELDS, "cnpj_basico", *ESTABLISHMENT_VALUES
)


def build_string_schema(fields: Iterable[str]) -> str:
    """Build a DDL schema with every field typed as STRING."""
    return ", ".join(f"{field} STRING" for field in fields)


COMPANIES_SCHEMA = "cnpj_basico STRING, razao_social STRING, natureza_juridica INT, capital_social DECIMAL(18,2)"
COMPANY_SAMPLE_SCHEMA = "cnpj_basico BIGINT, razao_social STRING, natureza_juridica INT, capital_social DECIMAL(18,2)"
ESTABLISHMENTS_SCHEMA = (
    "cnpj_basico STRING, data_abertura DATE, cnae_fiscal INT, cod_municipio INT"
)
CODES_SCHEMA = "codigo INT, descricao STRING"
GOLD_SCHEMA = (
    "cnpj_basico STRING, razao_social STRING, capital_social DECIMAL(18,2), "
    "data_abertura DATE, cnae_fiscal INT, cod_municipio INT"
)
ACCOUNTS_SCHEMA = "id BIGINT, nome_completo STRING, email STRING, hashed_password STRING, is_active BOOLEAN"
ACCOUNT_REQUESTS_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, kind STRING, "
    "email STRING, nome_completo STRING, hashed_password STRING"
)
RAW_COMPANIES_SCHEMA = (
    f"{build_string_schema(COMPANY_FIELDS)}, shard INT, record_no BIGINT"
)
RAW_ESTABLISHMENTS_SCHEMA = (
    f"{build_string_schema(ESTABLISHMENT_FIELDS)}, shard INT, record_no BIGINT"
)
RAW_CODES_SCHEMA = build_string_schema(CODE_FIELDS)
SNAPSHOT_FILES_SCHEMA = "file_path STRING, arrived_at TIMESTAMP_NTZ, content BINARY"

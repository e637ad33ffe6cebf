"""DuckDB CTEs for the cleaned inputs, shared by the reference queries."""

NUMBER_PATTERN = r"[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*"
WHITESPACE_PATTERN = r"[\s\v\x1c-\x1f\x85\pZ]+"


def code(text: str) -> str:
    """Build SQL that parses text as an integer code, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}')
                    THEN TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS INTEGER) END"""


def amount(text: str) -> str:
    """Build SQL that parses an amount with a decimal comma, or null if invalid."""
    return f"""CASE WHEN regexp_full_match(replace({text}, ',', '.'), '{NUMBER_PATTERN}')
                    THEN TRY_CAST(replace({text}, ',', '.') AS DECIMAL(18,2)) END"""


def day(text: str) -> str:
    """Build SQL that parses a YYYYMMDD date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') AND {text} NOT LIKE '0000%'
                    THEN CAST(try_strptime({text}, '%Y%m%d') AS DATE) END"""


def name(text: str) -> str:
    """Build SQL that trims and uppercases text."""
    return f"upper(regexp_replace({text}, '^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$', '', 'g'))"


def band(capital: str) -> str:
    """Build SQL that maps a positive amount to its capital band label."""
    return f"""CASE WHEN {capital} <= 10000 THEN 'Até 10k'
                    WHEN {capital} <= 100000 THEN '10k - 100k'
                    WHEN {capital} <= 1000000 THEN '100k - 1M' ELSE 'Acima de 1M' END"""


def format_money_sql(cents: str) -> str:
    """Build SQL that formats integer cents as currency, e.g. 'R$ 1,234.50'."""
    grouped = rf"reverse(regexp_replace(reverse(({cents} // 100)::VARCHAR), '(...)\B', '\1,', 'g'))"
    return f"'R$ ' || {grouped} || '.' || lpad(({cents} % 100)::VARCHAR, 2, '0')"


def divide_half_even_sql(dividend: str, divisor: str) -> str:
    """Build SQL that divides two integers, rounding half to even."""
    return f"""((2 * {dividend} + {divisor}) // (2 * {divisor})
                - ((2 * {dividend}) % (4 * {divisor}) = {divisor})::INT)"""


def _clean_companies_sql(table: str) -> str:
    return f"""
    SELECT ltrim(cnpj_basico, '0') AS cnpj_basico,
           {name("razao_social")} AS razao_social,
           coalesce({code("natureza_juridica")}, 0) AS natureza_juridica,
           coalesce({amount("capital_social")}, 0) AS capital_social, shard, record_no
    FROM {table}"""


def _latest_companies_sql(table: str) -> str:
    return f"""
    SELECT * FROM ({_clean_companies_sql(table)}) WHERE cnpj_basico IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY shard DESC, record_no DESC) = 1"""


def _clean_establishments_sql(table: str) -> str:
    return f"""
    SELECT ltrim(cnpj_basico, '0') AS cnpj_basico, {day("data_abertura")} AS data_abertura,
           coalesce({code("cnae_fiscal")}, 0) AS cnae_fiscal,
           coalesce({code("cod_municipio")}, 0) AS cod_municipio
    FROM {table}"""


def latest_branches_sql(table: str) -> str:
    """Build SQL that selects the latest record per establishment, with its status and location."""
    return f"""
    SELECT ltrim(t.cnpj_basico, '0') AS cnpj_basico, ltrim(t.cnpj_ordem, '0') AS cnpj_ordem,
           coalesce({code("situacao_cadastral")}, 0) AS status,
           coalesce({code("cod_municipio")}, 0) AS city,
           [{name("logradouro")}, {name("numero")}, {name("cep")}] AS address
    FROM {table} t WHERE t.cnpj_basico IS NOT NULL AND t.cnpj_ordem IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ltrim(t.cnpj_basico, '0'), ltrim(t.cnpj_ordem, '0')
                               ORDER BY shard DESC, record_no DESC) = 1"""


PRIOR_GOLD = f"""
    SELECT cnpj_basico, razao_social, capital_social, data_abertura, cnae_fiscal, cod_municipio
    FROM ({_clean_companies_sql("raw_companies_prior")})
    JOIN ({_clean_establishments_sql("raw_establishments_prior")}) USING (cnpj_basico)"""

CLEANED_CTES = f"""
WITH RECURSIVE
companies AS ({_clean_companies_sql("raw_companies")}),
latest AS ({_latest_companies_sql("raw_companies")}),
latest_prior AS ({_latest_companies_sql("raw_companies_prior")}),
establishments AS ({_clean_establishments_sql("raw_establishments")}),
sectors AS (SELECT {code("codigo")} AS codigo, descricao FROM raw_sectors),
cities AS (SELECT {code("codigo")} AS codigo, descricao FROM raw_cities),
natures AS (SELECT {code("codigo")} AS codigo, descricao FROM raw_natures),
gold AS (
    SELECT cnpj_basico, razao_social, capital_social, data_abertura, cnae_fiscal, cod_municipio
    FROM companies JOIN establishments USING (cnpj_basico)),
board AS (
    SELECT cnpj_basico, razao_social, capital_social, data_abertura, s.descricao AS setor,
           c.descricao AS cidade, year(data_abertura)::INT AS ano
    FROM gold
    LEFT JOIN sectors s ON s.codigo = cnae_fiscal
    LEFT JOIN cities c ON c.codigo = cod_municipio
    WHERE capital_social > 0),
pairs AS (
    SELECT cnpj_basico, descricao AS natureza, capital_social
    FROM companies JOIN natures ON codigo = natureza_juridica WHERE capital_social > 0)
"""

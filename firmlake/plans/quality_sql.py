"""The data quality checks and audits in DuckDB SQL."""

from firmlake.plans.inputs_sql import CLEANED_CTES, amount, code, day
from firmlake.schemas import LAYOUTS

CHECK_COMPANY_CONSTRAINTS = r"""
SELECT shard, record_no, cnpj_basico, natureza_juridica, broken = '' AS valido,
       nullif(broken, '') AS motivos
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN cnpj_basico IS NULL THEN 'key_null' END,
        CASE WHEN length(cnpj_basico) > 8 THEN 'key_too_long' END,
        CASE WHEN natureza_juridica IS NOT NULL
              AND (NOT regexp_full_match(natureza_juridica, '[\s\v]*[+-]?\d+[\s\v]*')
                   OR TRY_CAST(natureza_juridica AS INTEGER) IS NULL)
             THEN 'nature_not_integer' END) AS broken
    FROM raw_companies)
"""

JOIN_COVERAGE_AUDIT = f"""{CLEANED_CTES},
c AS (SELECT cnpj_basico, count(*) AS m FROM companies GROUP BY ALL),
e AS (SELECT cnpj_basico, count(*) AS n FROM establishments GROUP BY ALL),
classed AS (
    SELECT *, CASE WHEN cnpj_basico IS NULL THEN 'null_key' WHEN n IS NULL THEN 'company_only'
                   WHEN m IS NULL THEN 'establishment_only' ELSE 'matched' END AS situacao
    FROM c FULL JOIN e USING (cnpj_basico))
SELECT situacao, count(cnpj_basico) AS chaves, coalesce(sum(m), 0)::BIGINT AS linhas_empresas,
       coalesce(sum(n), 0)::BIGINT AS linhas_estabelecimentos,
       coalesce(sum(m * n), 0)::BIGINT AS linhas_gold
FROM (SELECT unnest(['matched', 'company_only', 'establishment_only', 'null_key']) AS situacao)
LEFT JOIN classed USING (situacao) GROUP BY situacao
"""

BRANCH_LISTING_AUDIT = f"""
SELECT cnpj_basico, count(*) AS linhas, count(DISTINCT branch) AS unidades,
       count(DISTINCT branch) FILTER (head) AS matrizes
FROM (SELECT ltrim(cnpj_basico, '0') AS cnpj_basico, [ltrim(cnpj_ordem, '0')] AS branch,
             {code("matriz_filial")} = 1 AS head
      FROM raw_establishments WHERE cnpj_basico IS NOT NULL)
GROUP BY cnpj_basico HAVING linhas > unidades OR matrizes != 1
"""

UNKNOWN_CODE_AUDIT = f"""{CLEANED_CTES},
used AS (
    SELECT campo, codigo, count(*) AS qtd
    FROM (SELECT 'natureza_juridica' AS campo, natureza_juridica AS codigo FROM companies
          UNION ALL SELECT 'cnae_fiscal', cnae_fiscal FROM establishments
          UNION ALL SELECT 'cod_municipio', cod_municipio FROM establishments)
    GROUP BY ALL),
listed AS (
    SELECT 'natureza_juridica' AS campo, * FROM natures
    UNION ALL SELECT 'cnae_fiscal', * FROM sectors UNION ALL SELECT 'cod_municipio', * FROM cities)
SELECT u.campo, u.codigo,
       CASE WHEN count(l.codigo) = 0 THEN 'unknown' WHEN count(l.codigo) > 1 THEN 'repeated'
            WHEN count(descricao) = 0 THEN 'unlabelled' END AS problema, qtd
FROM used u LEFT JOIN listed l ON l.campo = u.campo AND l.codigo = u.codigo
GROUP BY u.campo, u.codigo, qtd HAVING problema IS NOT NULL
"""

_FIELD_VALUES = " UNION ALL ".join(
    f"SELECT '{field}' AS campo, shard, {field} AS text, {parse(field)} IS NULL AS lost "
    f"FROM {table}"
    for table, field, parse in (
        ("raw_companies", "capital_social", amount),
        ("raw_companies", "natureza_juridica", code),
        ("raw_establishments", "data_abertura", day),
        ("raw_establishments", "cnae_fiscal", code),
        ("raw_establishments", "cod_municipio", code),
    )
)

PARSE_LOSS_AUDIT = f"""
SELECT campo, shard, count(*) AS qtd, count(*) - count(text) AS nulos,
       count(text) FILTER (lost) AS ilegiveis,
       first(text ORDER BY uses DESC, text) FILTER (lost AND text IS NOT NULL) AS exemplo
FROM (SELECT *, count(*) OVER (PARTITION BY campo, shard, text) AS uses FROM ({_FIELD_VALUES}))
GROUP BY campo, shard
"""

SHARED_CITY_NAME_AUDIT = f"""{CLEANED_CTES},
shared AS (
    SELECT descricao AS cidade, codigo AS cod_municipio
    FROM (SELECT DISTINCT * FROM cities WHERE codigo IS NOT NULL AND descricao IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY descricao) > 1),
totals AS (
    SELECT cidade, cod_municipio, count(capital_social) AS qtd,
           coalesce(sum(capital_social), 0) AS capital_total
    FROM shared LEFT JOIN (SELECT * FROM gold WHERE capital_social > 0) USING (cod_municipio)
    GROUP BY ALL)
SELECT *, capital_total / nullif(sum(capital_total) OVER (PARTITION BY cidade), 0) AS fatia
FROM totals
"""

REPORT_RECONCILIATION = CLEANED_CTES + " UNION ALL ".join(
    f"""SELECT '{stage}' AS etapa, count(*) AS qtd, count(DISTINCT cnpj_basico) AS empresas,
               coalesce(sum(capital_social), 0) AS capital_total FROM {source_sql}"""
    for stage, source_sql in (
        ("loaded", "companies"),
        ("report", "companies WHERE capital_social > 0"),
        ("profile", "pairs"),
        ("gold", "gold"),
        ("gold_positive", "gold WHERE capital_social > 0"),
        ("board", "board"),
    )
)


def _field_drift_sql(table: str, field: str) -> str:
    return f"""
    SELECT '{table}' AS tabela, '{field}' AS campo,
           coalesce(sum(a), 0)::BIGINT AS qtd_antes, coalesce(sum(b), 0)::BIGINT AS qtd_depois,
           coalesce(max(a) FILTER (v IS NULL), 0) AS nulos_antes,
           coalesce(max(b) FILTER (v IS NULL), 0) AS nulos_depois,
           count(v) FILTER (a > 0) AS distintos_antes, count(v) FILTER (b > 0) AS distintos_depois,
           count(v) FILTER (a = 0) AS novos, sum(gap) / 2 AS distancia
    FROM (
        SELECT *, abs(a / nullif(sum(a) OVER (), 0) - b / nullif(sum(b) OVER (), 0)) AS gap
        FROM (SELECT v, count(*) FILTER (NOT now) AS a, count(*) FILTER (now) AS b
              FROM (SELECT {field} AS v, false AS now FROM raw_{table}_prior
                    UNION ALL SELECT {field}, true FROM raw_{table})
              GROUP BY v))"""


SNAPSHOT_DRIFT_REPORT = " UNION ALL ".join(
    _field_drift_sql(table, field)
    for table in ("companies", "establishments")
    for field in LAYOUTS[table]
)

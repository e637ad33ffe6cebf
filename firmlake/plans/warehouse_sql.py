"""The warehouse queries in DuckDB SQL."""

from firmlake.plans.inputs_sql import (
    CLEANED_CTES,
    PRIOR_GOLD,
    band,
    latest_branches_sql,
)

CLEAN_COMPANIES = f"{CLEANED_CTES} SELECT * EXCLUDE (shard, record_no) FROM companies"

CLEAN_ESTABLISHMENTS = f"{CLEANED_CTES} SELECT * FROM establishments"

JOIN_GOLD = f"{CLEANED_CTES} SELECT * FROM gold"

DEDUPE_COMPANIES = f"""{CLEANED_CTES},
counted AS (
    SELECT cnpj_basico, count(*) AS qtd,
           count(DISTINCT (razao_social, natureza_juridica, capital_social)) > 1 AS conflito
    FROM companies GROUP BY ALL)
SELECT * EXCLUDE (shard, record_no) FROM latest JOIN counted USING (cnpj_basico)
"""

COMPANY_FOOTPRINT = f"""{CLEANED_CTES},
main_city AS (
    SELECT cnpj_basico, cod_municipio FROM establishments WHERE cod_municipio != 0
    GROUP BY cnpj_basico, cod_municipio
    QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY count(*) DESC, cod_municipio) = 1)
SELECT c.cnpj_basico, razao_social, capital_social,
       count(e.cnpj_basico) AS estabelecimentos,
       count(DISTINCT nullif(e.cod_municipio, 0)) AS cidades,
       count(DISTINCT nullif(cnae_fiscal, 0)) AS setores,
       min(data_abertura) AS primeira_abertura, max(data_abertura) AS ultima_abertura,
       m.cod_municipio AS municipio_principal
FROM latest c
LEFT JOIN establishments e ON e.cnpj_basico = c.cnpj_basico
LEFT JOIN main_city m ON m.cnpj_basico = c.cnpj_basico
GROUP BY ALL
"""

_CHANGED_CONDITION = """(p.cnpj_basico IS DISTINCT FROM c.cnpj_basico
    OR p.razao_social IS DISTINCT FROM c.razao_social
    OR p.natureza_juridica != c.natureza_juridica OR p.capital_social != c.capital_social)"""
_SNAPSHOT_JOIN = "latest_prior p FULL JOIN latest c ON p.cnpj_basico = c.cnpj_basico"

COMPANY_SNAPSHOT_DIFF = f"""{CLEANED_CTES}
SELECT coalesce(c.cnpj_basico, p.cnpj_basico) AS cnpj_basico,
       CASE WHEN p.cnpj_basico IS NULL THEN 'added' WHEN c.cnpj_basico IS NULL THEN 'removed'
            ELSE 'changed' END AS mudanca,
       p.razao_social AS razao_antes, c.razao_social AS razao_depois,
       p.natureza_juridica AS natureza_antes, c.natureza_juridica AS natureza_depois,
       p.capital_social AS capital_antes, c.capital_social AS capital_depois
FROM {_SNAPSHOT_JOIN} WHERE {_CHANGED_CONDITION}
"""

CAPITAL_BAND_MIGRATION = f"""{CLEANED_CTES}
SELECT CASE WHEN p.cnpj_basico IS NULL THEN 'Ausente' WHEN p.capital_social <= 0 THEN 'Sem capital'
            ELSE {band("p.capital_social")} END AS faixa_antes,
       CASE WHEN c.cnpj_basico IS NULL THEN 'Ausente' WHEN c.capital_social <= 0 THEN 'Sem capital'
            ELSE {band("c.capital_social")} END AS faixa_depois,
       count(*) AS empresas,
       coalesce(sum(c.capital_social), 0) - coalesce(sum(p.capital_social), 0) AS variacao_capital
FROM {_SNAPSHOT_JOIN} GROUP BY ALL
"""

MERGE_COMPANY_SNAPSHOT = f"""{CLEANED_CTES}
SELECT coalesce(c.cnpj_basico, p.cnpj_basico) AS cnpj_basico,
       if(c.cnpj_basico IS NULL, p.razao_social, c.razao_social) AS razao_social,
       coalesce(c.natureza_juridica, p.natureza_juridica) AS natureza_juridica,
       coalesce(c.capital_social, p.capital_social) AS capital_social,
       c.cnpj_basico IS NOT NULL AS presente,
       if({_CHANGED_CONDITION}, '2026-02', '2026-01') AS alterado_em
FROM {_SNAPSHOT_JOIN}
"""

REFRESH_GOLD_INCREMENTAL = f"""{CLEANED_CTES}
SELECT c.cnpj_basico, c.razao_social, c.capital_social, data_abertura, cnae_fiscal, cod_municipio,
       {_CHANGED_CONDITION} AS atualizado
FROM {_SNAPSHOT_JOIN} JOIN establishments e ON e.cnpj_basico = c.cnpj_basico
"""

ROLL_GOLD_FORWARD = f"""{CLEANED_CTES}
SELECT * EXCLUDE (now), count(*) FILTER (NOT now) AS qtd_antes, count(*) FILTER (now) AS qtd_depois
FROM (SELECT *, false AS now FROM ({PRIOR_GOLD}) UNION ALL SELECT *, true FROM gold)
WHERE EXISTS (FROM gold)
GROUP BY ALL HAVING qtd_antes != qtd_depois
"""

_BRANCHES = f"""{CLEANED_CTES},
branches_prior AS ({latest_branches_sql("raw_establishments_prior")}),
branches AS ({latest_branches_sql("raw_establishments")})"""

ESTABLISHMENT_SNAPSHOT_DIFF = f"""{_BRANCHES}
SELECT cnpj_basico, cnpj_ordem,
       CASE WHEN p.status IS NULL THEN 'opened' WHEN c.status IS NULL THEN 'removed'
            WHEN p.status = 2 AND c.status != 2 THEN 'closed'
            WHEN p.status != 2 AND c.status = 2 THEN 'reopened'
            WHEN p.city != c.city OR p.address IS DISTINCT FROM c.address THEN 'moved'
       END AS mudanca,
       p.status IS NOT NULL AND c.status IS NOT NULL
           AND (p.city != c.city OR p.address IS DISTINCT FROM c.address) AS mudou_local,
       p.status AS situacao_antes, c.status AS situacao_depois,
       p.city AS municipio_antes, c.city AS municipio_depois
FROM branches_prior p FULL JOIN branches c USING (cnpj_basico, cnpj_ordem)
WHERE mudanca IS NOT NULL
"""

CITY_CAPITAL_BRIDGE = f"""{_BRANCHES},
p AS (FROM branches_prior JOIN latest_prior USING (cnpj_basico) WHERE capital_social > 0),
c AS (FROM branches JOIN latest USING (cnpj_basico) WHERE capital_social > 0),
stayed AS (
    SELECT p.city AS old_city, c.city AS new_city, p.capital_social AS held,
           c.capital_social AS holds
    FROM p JOIN c USING (cnpj_basico, cnpj_ordem)),
entries (city, kind, amount) AS (
    SELECT city, 'before', capital_social::DECIMAL(38,2) FROM p
    UNION ALL SELECT city, 'after', capital_social FROM c
    UNION ALL SELECT city, 'in', capital_social FROM c ANTI JOIN p USING (cnpj_basico, cnpj_ordem)
    UNION ALL SELECT city, 'out', capital_social FROM p ANTI JOIN c USING (cnpj_basico, cnpj_ordem)
    UNION ALL SELECT new_city, 'came', held FROM stayed WHERE old_city != new_city
    UNION ALL SELECT old_city, 'went', held FROM stayed WHERE old_city != new_city
    UNION ALL SELECT new_city, 'change', holds - held FROM stayed)
SELECT city AS cod_municipio, sum(if(kind = 'before', amount, 0)) AS capital_antes,
       sum(if(kind = 'in', amount, 0)) AS entradas, sum(if(kind = 'out', amount, 0)) AS saidas,
       sum(if(kind = 'came', amount, 0)) AS chegadas, sum(if(kind = 'went', amount, 0)) AS partidas,
       sum(if(kind = 'change', amount, 0)) AS ajustes,
       sum(if(kind = 'after', amount, 0)) AS capital_depois
FROM entries GROUP BY ALL
"""

QUERY_GOLD_CATALOG = f"""{CLEANED_CTES}
SELECT * EXCLUDE (cnpj_basico, ano) FROM board WHERE cidade = 'PORTO D''ALVURIM'
"""

PUBLISH_GOLD_DATABASE = f"""{CLEANED_CTES}
SELECT cod_municipio, count(*) AS qtd, count(razao_social) AS nomes,
       sum(capital_social) AS capital_total, max(data_abertura) AS ultima_abertura
FROM gold GROUP BY ALL
"""

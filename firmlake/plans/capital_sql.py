"""DuckDB reference SQL for the capital queries."""

from firmlake.plans.inputs_sql import (
    CLEANED_CTES,
    band,
    divide_half_even_sql,
    format_money_sql,
)

_RANKED_NATURES = """
    SELECT (row_number() OVER (ORDER BY avg(capital_social) DESC, natureza))::INT AS posicao,
           natureza, count(*) AS qtd, avg(capital_social) AS media
    FROM pairs WHERE natureza IS NOT NULL GROUP BY natureza QUALIFY posicao <= 10"""

_BANDS = f"""
    SELECT ordem, faixa_capital, count(capital_social) AS qtd
    FROM (VALUES (1, 'Até 10k'), (2, '10k - 100k'), (3, '100k - 1M'), (4, 'Acima de 1M'))
        AS bands (ordem, faixa_capital)
    LEFT JOIN pairs ON faixa_capital = {band("capital_social")} GROUP BY ALL"""

_NUMBERED_PAIRS = """
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY natureza ORDER BY capital_social) AS i,
           count(*) OVER (PARTITION BY natureza) AS n
    FROM pairs WHERE natureza IS NOT NULL)"""

_SUMMARY = """
    SELECT count(*) AS total, sum(capital_social) AS soma, max(capital_social) AS maximo,
           avg(capital_social) AS media
    FROM companies WHERE capital_social > 0"""

CAPITAL_SUMMARY = f"{CLEANED_CTES} {_SUMMARY}"

MEAN_CAPITAL_BY_NATURE = f"""{CLEANED_CTES}
SELECT natureza, count(*) AS qtd, sum(capital_social) AS capital_total, avg(capital_social) AS media
FROM pairs WHERE natureza IS NOT NULL GROUP BY natureza
"""

COUNT_BY_BAND = f"{CLEANED_CTES} {_BANDS}"

TOP_NATURES = f"{CLEANED_CTES} {_RANKED_NATURES}"

CAPITAL_PROFILE = f"""{CLEANED_CTES}
SELECT 'natures' AS painel, posicao, natureza AS rotulo, qtd, media FROM ({_RANKED_NATURES})
UNION ALL SELECT 'bands', *, NULL FROM ({_BANDS})
"""

EXECUTIVE_REPORT = f"""{CLEANED_CTES},
summary AS (SELECT *, (soma * 100)::HUGEINT AS cents FROM ({_SUMMARY}))
SELECT * EXCLUDE (cents), translate({format_money_sql("cents")}, ',.', '.,') AS soma_texto,
       translate({format_money_sql(divide_half_even_sql("cents", "total"))}, ',.', '.,') AS media_texto,
       '01/03/2026 09:05' AS gerado_em
FROM summary
"""

NATURE_BAND_MATRIX = f"""{CLEANED_CTES}
SELECT natureza, count(*) FILTER (capital_social <= 10000) AS ate_10k,
       count(*) FILTER (capital_social > 10000 AND capital_social <= 100000) AS de_10k_a_100k,
       count(*) FILTER (capital_social > 100000 AND capital_social <= 1000000) AS de_100k_a_1m,
       count(*) FILTER (capital_social > 1000000) AS acima_1m, count(*) AS qtd
FROM pairs WHERE natureza IS NOT NULL GROUP BY natureza
"""

NATURE_SECTOR_CAPITAL = f"""{CLEANED_CTES},
members AS (
    SELECT DISTINCT n.descricao AS natureza, s.descricao AS setor, cnpj_basico, capital_social
    FROM latest JOIN establishments USING (cnpj_basico)
    JOIN natures n ON n.codigo = natureza_juridica JOIN sectors s ON s.codigo = cnae_fiscal
    WHERE capital_social > 0)
SELECT natureza, setor, count(*) AS empresas, sum(capital_social) AS capital_total,
       avg(capital_social) AS capital_medio
FROM members WHERE natureza IS NOT NULL AND setor IS NOT NULL GROUP BY ALL
"""

CAPITAL_QUANTILES_BY_NATURE = f"""{CLEANED_CTES}, {_NUMBERED_PAIRS}
SELECT natureza, n AS qtd,
       min(capital_social) FILTER (100 * i >= 25 * n) AS p25,
       min(capital_social) FILTER (100 * i >= 50 * n) AS p50,
       min(capital_social) FILTER (100 * i >= 75 * n) AS p75,
       min(capital_social) FILTER (100 * i >= 99 * n) AS p99
FROM numbered GROUP BY natureza, n
"""

CAPITAL_CONCENTRATION = f"""{CLEANED_CTES}, {_NUMBERED_PAIRS}
SELECT natureza, n AS qtd, sum(capital_social) AS capital_total,
       n / sum(n) OVER () AS fatia_empresas,
       capital_total / sum(capital_total) OVER () AS fatia_capital,
       sum((2 * i - n - 1) * capital_social::DECIMAL(38,2)) / (n * capital_total) AS gini,
       sum(capital_social) FILTER (i > n - ceil(n / 100)) / capital_total AS fatia_topo
FROM numbered GROUP BY natureza, n
"""

COMPANY_CAPITAL_RANK = f"""{CLEANED_CTES}
SELECT cnpj_basico, natureza_juridica, capital_social,
       rank() OVER (ORDER BY capital_social DESC) AS posicao,
       rank() OVER (PARTITION BY natureza_juridica ORDER BY capital_social DESC)
           AS posicao_natureza,
       sum(capital_social) OVER (ORDER BY capital_social DESC) / sum(capital_social) OVER ()
           AS fatia_acumulada
FROM latest WHERE capital_social > 0
"""

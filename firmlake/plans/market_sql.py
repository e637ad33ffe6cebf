"""The market queries in DuckDB SQL."""

from firmlake.plans.inputs_sql import (
    CLEANED_CTES,
    code,
    day,
    divide_half_even_sql,
    format_money_sql,
)

_DISPLAY_COLUMNS = "razao_social, capital_social, data_abertura, setor, cidade"
_CAPITAL_DESC_ORDER = "capital_social DESC, razao_social, data_abertura, setor, cidade"
_SECTOR = "setor = 'Comércio de tralhas e miudezas'"
_CITY = "cidade = 'PORTO D''ALVURIM'"

BOARD_ROWS = f"{CLEANED_CTES} SELECT * FROM board"

MARKET_BOARD = f"""{CLEANED_CTES},
chosen AS (
    SELECT 'sector' AS selecao, * FROM board WHERE {_SECTOR}
    UNION ALL SELECT 'city', * FROM board WHERE {_CITY}
    UNION ALL SELECT 'both', * FROM board WHERE {_SECTOR} AND {_CITY}),
leading_cities AS (
    SELECT selecao, cidade, sum(capital_social) AS capital,
           row_number() OVER (PARTITION BY selecao ORDER BY capital DESC, cidade) AS posicao
    FROM chosen WHERE cidade IS NOT NULL GROUP BY selecao, cidade QUALIFY posicao <= 10),
panels AS (
    SELECT * FROM (
        SELECT selecao, 'kpis' AS painel, 1 AS posicao, count(*) AS qtd,
               sum(capital_social) AS capital, avg(capital_social) AS valor
        FROM chosen GROUP BY selecao
        UNION ALL BY NAME
        SELECT selecao, 'years' AS painel, ano, count(*) AS qtd,
               row_number() OVER (PARTITION BY selecao ORDER BY ano) AS posicao
        FROM chosen WHERE ano IS NOT NULL GROUP BY selecao, ano
        UNION ALL BY NAME
        SELECT *, 'cities' AS painel, capital / sum(capital) OVER (PARTITION BY selecao) AS valor
        FROM leading_cities
        UNION ALL BY NAME
        SELECT * EXCLUDE (capital_social), 'companies' AS painel, capital_social AS capital,
               row_number() OVER (PARTITION BY selecao ORDER BY {_CAPITAL_DESC_ORDER}) AS posicao
        FROM chosen QUALIFY posicao <= 20))
SELECT selecao, painel, posicao::INT AS posicao, ano, razao_social, data_abertura, setor, cidade,
       qtd, capital, valor
FROM panels
"""

BOARD_FILTER_OPTIONS = """
SELECT filtro, (row_number() OVER (PARTITION BY filtro ORDER BY rotulo))::INT AS posicao, rotulo
FROM (SELECT 'setor' AS filtro, descricao AS rotulo FROM raw_sectors
      UNION SELECT 'cidade', descricao FROM raw_cities)
UNION ALL VALUES ('setor', 0, 'Todos'), ('cidade', 0, 'Todas')
"""

BOARD_KPIS = f"""{CLEANED_CTES},
totals AS (
    SELECT count(*) AS qtd, sum(capital_social) AS capital_total,
           avg(capital_social) AS capital_medio, (capital_total * 100)::HUGEINT AS cents
    FROM board)
SELECT * EXCLUDE (cents), format('{{:,}}', qtd) AS qtd_texto, {format_money_sql("cents")} AS total_texto,
       {format_money_sql(divide_half_even_sql("cents", "qtd"))} AS medio_texto
FROM totals
"""

BOARD_OPENINGS_BY_YEAR = f"""{CLEANED_CTES}
SELECT ano, count(*) AS qtd FROM board WHERE ano IS NOT NULL GROUP BY ano
"""

CAPITAL_BY_CITY = f"""{CLEANED_CTES}
SELECT cidade, sum(capital_social) AS capital_total FROM board WHERE cidade IS NOT NULL GROUP BY ALL
"""

BOARD_TOP_CITIES = f"""{CLEANED_CTES},
ranked AS (
    SELECT (row_number() OVER (ORDER BY sum(capital_social) DESC, cidade))::INT AS posicao,
           cidade, sum(capital_social) AS capital_total
    FROM board WHERE cidade IS NOT NULL GROUP BY cidade)
SELECT *, capital_total / sum(capital_total) OVER () AS fatia FROM ranked WHERE posicao <= 10
"""

BOARD_TOP_COMPANIES = f"""{CLEANED_CTES}
SELECT (row_number() OVER (ORDER BY {_CAPITAL_DESC_ORDER}))::INT AS posicao, {_DISPLAY_COLUMNS}, ano
FROM board QUALIFY posicao <= 20
"""

BOARD_PREVIEW = (
    f"{CLEANED_CTES} SELECT {_DISPLAY_COLUMNS} FROM board ORDER BY ALL LIMIT 30000"
)

EXPORT_BOARD_CSV = f"""{CLEANED_CTES}
SELECT {_DISPLAY_COLUMNS}, 'R$ ' || capital_social AS capital_texto,
       translate({format_money_sql("cents")}, ',.', '.,') AS capital_brl
FROM (SELECT *, (capital_social::DECIMAL(38,2) * 100)::HUGEINT AS cents FROM board)
"""

SEGMENT_KPI_CUBE = f"""{CLEANED_CTES},
selections AS (
    SELECT 'all' AS nivel, * REPLACE ('Todos' AS setor, 'Todas' AS cidade) FROM board
    UNION ALL SELECT 'sector', * REPLACE ('Todas' AS cidade) FROM board
    UNION ALL SELECT 'city', * REPLACE ('Todos' AS setor) FROM board
    UNION ALL SELECT 'both', * FROM board)
SELECT nivel, setor, cidade, count(*) AS qtd, count(DISTINCT cnpj_basico) AS empresas,
       sum(capital_social) AS capital_total, avg(capital_social) AS capital_medio
FROM selections WHERE setor IS NOT NULL AND cidade IS NOT NULL GROUP BY ALL
"""

SECTOR_OPENING_TREND = f"""{CLEANED_CTES},
yearly AS (
    SELECT setor, ano, count(*) AS qtd FROM board
    WHERE setor IS NOT NULL AND ano IS NOT NULL GROUP BY ALL)
SELECT y.*, (sum(y.qtd) OVER (PARTITION BY y.setor ORDER BY y.ano))::BIGINT AS acumulado,
       coalesce(b.qtd, 0) AS qtd_anterior, (y.qtd - b.qtd) / b.qtd AS variacao
FROM yearly y LEFT JOIN yearly b ON b.setor = y.setor AND b.ano = y.ano - 1
"""

FORECAST_SECTOR_OPENINGS = f"""{CLEANED_CTES},
recent AS (SELECT setor, ano FROM board WHERE setor IS NOT NULL AND ano BETWEEN 2016 AND 2025),
yearly AS (
    SELECT setor, ano, sum(weight) AS openings
    FROM (SELECT *, 1 AS weight FROM recent
          UNION ALL SELECT DISTINCT setor, unnest(range(2016, 2026)), 0 FROM recent)
    GROUP BY ALL)
SELECT setor, sum(openings)::BIGINT AS qtd, round(regr_slope(openings, ano), 6) + 0.0 AS tendencia,
       round(greatest(regr_intercept(openings, ano - 2026), 0), 6) AS previsao
FROM yearly GROUP BY setor
"""

OPENING_COHORT_SURVIVAL = f"""{CLEANED_CTES}
SELECT year({day("e.data_abertura")})::INT AS ano, count(*) AS qtd,
       count(*) FILTER ({code("situacao_cadastral")} = 2) AS ativos, ativos / qtd AS fatia_ativa
FROM raw_establishments e
JOIN companies c ON c.cnpj_basico = ltrim(e.cnpj_basico, '0') AND capital_social > 0
LEFT JOIN sectors ON sectors.codigo = coalesce({code("cnae_fiscal")}, 0)
LEFT JOIN cities ON cities.codigo = coalesce({code("cod_municipio")}, 0)
WHERE ano IS NOT NULL GROUP BY ano
"""

TOP_CITIES_PER_SECTOR = f"""{CLEANED_CTES},
totals AS (
    SELECT setor, cidade, sum(capital_social) AS capital_total FROM board
    WHERE setor IS NOT NULL AND cidade IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT setor,
           (row_number() OVER (PARTITION BY setor ORDER BY capital_total DESC, cidade))::INT
               AS posicao,
           cidade, capital_total
    FROM totals)
SELECT *, capital_total / sum(capital_total) OVER (PARTITION BY setor) AS fatia
FROM ranked WHERE posicao <= 10
"""

TOP_COMPANIES_PER_CITY = f"""{CLEANED_CTES},
present AS (
    SELECT cidade, cnpj_basico, max(capital_social) AS capital, count(*) AS qtd,
           first(razao_social ORDER BY capital_social DESC, razao_social) AS razao_social
    FROM board WHERE cidade IS NOT NULL GROUP BY ALL)
SELECT cidade,
       (row_number() OVER (PARTITION BY cidade ORDER BY capital DESC, cnpj_basico))::INT AS posicao,
       cnpj_basico, razao_social, capital AS capital_social, qtd
FROM present QUALIFY posicao <= 20
"""

CITY_CAPITAL_ALLOCATION = f"""{CLEANED_CTES},
owned AS (
    SELECT *, max(capital_social) OVER company AS capital, count(*) OVER company AS spread,
           row_number() OVER (PARTITION BY cnpj_basico, cidade) = 1 AS once
    FROM board WINDOW company AS (PARTITION BY cnpj_basico))
SELECT cidade, count(*) AS qtd, count(DISTINCT cnpj_basico) AS empresas,
       sum(capital_social) AS capital_painel, sum(capital) FILTER (once) AS capital_unico,
       sum(capital / spread) AS capital_rateado
FROM owned WHERE cidade IS NOT NULL GROUP BY cidade
"""

SECTOR_SPECIALISATION = f"""{CLEANED_CTES},
counted AS (
    SELECT cidade, setor, count(*) AS qtd FROM board
    WHERE setor IS NOT NULL AND cidade IS NOT NULL GROUP BY ALL)
SELECT *, qtd / sum(qtd) OVER (PARTITION BY cidade) AS fatia_cidade,
       fatia_cidade / (sum(qtd) OVER (PARTITION BY setor) / sum(qtd) OVER ()) AS quociente
FROM counted
"""

SECTOR_REACH_WITH_SECONDARY = f"""{CLEANED_CTES},
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS line, cnae_fiscal, cnae_secundaria FROM raw_establishments),
pieces AS (
    SELECT line, cnae_fiscal AS piece, true AS main FROM numbered
    UNION ALL SELECT line, unnest(string_split(cnae_secundaria, ',')), false FROM numbered),
reached AS (
    SELECT line, descricao AS setor, bool_or(main) AS main
    FROM (SELECT *, {code("piece")} AS codigo FROM pieces) JOIN sectors USING (codigo)
    WHERE codigo != 0 AND descricao IS NOT NULL GROUP BY line, descricao)
SELECT setor, count(*) FILTER (main) AS principal, count(*) FILTER (NOT main) AS secundaria
FROM reached GROUP BY setor
"""

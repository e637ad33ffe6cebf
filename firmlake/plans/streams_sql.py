"""The final output tables of the streaming jobs, expressed in DuckDB SQL."""

from firmlake.plans.accounts_sql import REQUEST_CTES
from firmlake.plans.inputs_sql import CLEANED_CTES, day

STREAM_GOLD_APPEND = f"{CLEANED_CTES} SELECT * FROM gold"

STREAM_CITY_KPIS = f"""{CLEANED_CTES}
SELECT descricao AS cidade, count(*) AS qtd, sum(capital_social) AS capital_total,
       avg(capital_social) AS capital_medio, max(data_abertura) AS ultima_abertura
FROM gold JOIN cities ON codigo = cod_municipio
WHERE capital_social > 0 AND descricao IS NOT NULL GROUP BY descricao
"""

STREAM_MONTHLY_OPENINGS = f"""
SELECT year(opened)::INT AS ano, month(opened)::INT AS mes, count(*) AS qtd
FROM (SELECT DISTINCT shard, record_no, {day("data_abertura")} AS opened FROM raw_establishments)
WHERE opened IS NOT NULL GROUP BY ALL
"""

STREAM_COMPANY_UPSERT = f"""{CLEANED_CTES}
SELECT *, '2026-02' AS origem FROM latest
UNION ALL SELECT *, '2026-01' FROM latest_prior ANTI JOIN latest USING (cnpj_basico)
"""

STREAM_ACCOUNT_STATE = f"""{REQUEST_CTES},
candidates AS (
    SELECT email, nome_completo, hashed_password, is_active, NULL AS request_id,
           TIMESTAMP '-infinity' AS requested_at
    FROM holders
    UNION ALL
    SELECT email, nome_completo, hashed_password, true, request_id, requested_at FROM requests
    WHERE kind = 'signup' AND email IS NOT NULL AND hashed_password IS NOT NULL)
SELECT * EXCLUDE (requested_at) FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM requests r
    WHERE r.kind = 'erase' AND r.email = c.email
      AND (r.requested_at > c.requested_at
           OR r.requested_at = c.requested_at AND r.request_id > c.request_id))
QUALIFY row_number() OVER (PARTITION BY email ORDER BY requested_at, request_id) = 1
"""

STREAM_REQUEST_ACTIVITY = f"""{REQUEST_CTES}
SELECT date_trunc('hour', requested_at) AS hora, kind, count(*) AS qtd,
       count(*) - count(id) AS sem_conta
FROM requests LEFT JOIN holders USING (email) GROUP BY ALL
"""

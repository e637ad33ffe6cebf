"""DuckDB reference SQL for the account queries."""

REQUEST_CTES = """
WITH requests AS (SELECT DISTINCT * FROM account_requests),
holders AS (SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY email ORDER BY id) = 1)
"""

ERASE_ACCOUNTS = """
SELECT * FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM account_requests r WHERE kind = 'erase' AND r.email = a.email)
"""

LOOKUP_LOGIN_ACCOUNTS = f"""{REQUEST_CTES}
SELECT request_id, email, id IS NOT NULL AS encontrado, id AS account_id, h.nome_completo,
       h.hashed_password
FROM requests LEFT JOIN holders h USING (email) WHERE kind = 'login'
"""

SIGNUP_REJECTIONS = f"""{REQUEST_CTES},
signups AS (
    SELECT *, first_value(request_id) OVER (
        PARTITION BY email ORDER BY hashed_password IS NULL, requested_at, request_id) AS earliest
    FROM requests WHERE kind = 'signup')
SELECT request_id, email,
       CASE WHEN email IS NULL THEN 'email_null' WHEN s.hashed_password IS NULL THEN 'password_null'
            WHEN id IS NOT NULL THEN 'already_registered'
            WHEN earliest != request_id THEN 'duplicate_in_batch' END AS motivo,
       CASE WHEN motivo = 'duplicate_in_batch' THEN earliest END AS aceito_id
FROM signups s LEFT JOIN holders USING (email) WHERE motivo IS NOT NULL
"""

REPLAY_ACCOUNT_REQUESTS = f"""{REQUEST_CTES},
met AS (
    SELECT *, coalesce(
        last_value(CASE WHEN kind = 'erase' THEN false
                        WHEN kind = 'signup' AND hashed_password IS NOT NULL THEN email IS NOT NULL
                   END IGNORE NULLS)
            OVER (PARTITION BY email ORDER BY requested_at, request_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        email IN (SELECT email FROM accounts), false) AS registered
    FROM requests)
SELECT request_id, kind, email,
       CASE WHEN kind = 'signup' AND (email IS NULL OR hashed_password IS NULL) THEN 'invalid'
            WHEN kind = 'signup' THEN if(registered, 'duplicate', 'created')
            WHEN kind = 'erase' THEN if(registered, 'erased', 'unknown')
            WHEN kind = 'login' THEN if(registered, 'found', 'unknown')
            ELSE 'ignored' END AS resultado
FROM met
"""

AUDIT_STORED_ACCOUNTS = """
WITH counted AS (
    SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                          'abcdefghijklmnopqrstuvwxyz') AS folded,
           count(email) OVER (PARTITION BY email) AS same
    FROM accounts),
flagged AS (
    SELECT *, concat_ws(',', if(email IS NULL, 'email_null', NULL),
                        if(same > 1, 'email_repeated', NULL),
                        if(hashed_password IS NULL, 'password_null', NULL),
                        if(nome_completo IS NULL, 'name_null', NULL)) AS broken
    FROM counted)
SELECT id, email, greatest(same - 1, 0) AS iguais,
       count(email) OVER (PARTITION BY folded) - same AS parecidas,
       broken = '' AS valido, nullif(broken, '') AS motivos
FROM flagged
"""

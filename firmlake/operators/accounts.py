"""Process batches of sign-up, login and erasure requests for dashboard user accounts.

Emails are matched exactly. Plaintext passwords are never handled, and stored hashes are treated
as opaque strings. Redelivered requests are deduplicated.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, translate, trim

from firmlake.operators.joins import skew_join
from firmlake.operators.keyed import resolve_key_conflicts, flag_constraint_violations
from firmlake.operators.ordering import add_previous_non_null

REQUEST_ORDER = ("requested_at", "request_id")
PROFILE_COLUMNS = ("nome_completo", "email", "hashed_password")

REQUEST_ORDER_SQL = "struct(requested_at, request_id)"
HAS_CREDENTIALS = "email IS NOT NULL AND hashed_password IS NOT NULL"
VALID_SIGNUP = f"kind = 'signup' AND {HAS_CREDENTIALS}"

# Validation rules for stored accounts, mapping each rule name to its violation condition.
ACCOUNT_RULES = {
    "email_null": "email IS NULL",
    "email_repeated": "iguais > 0",
    "password_null": "hashed_password IS NULL",
    "name_null": "nome_completo IS NULL",
}


def login_accounts(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each login request to the account and password hash needed to verify it."""
    logins = requests.filter("kind = 'login'").select("request_id", "email").distinct()
    unique_accounts = deduplicate_by_email(
        accounts, "id", "nome_completo", "hashed_password"
    )
    return skew_join(logins, unique_accounts, "email", "left").selectExpr(
        "request_id",
        "email",
        "id IS NOT NULL AS encontrado",
        "id AS account_id",
        "nome_completo",
        "hashed_password",
    )


def validate_signups(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each sign-up with its rejection reason (`motivo`), which is null if accepted.

    For a duplicate within the batch, `aceito_id` is the ID of the request accepted instead.
    """
    signups = (
        requests.filter("kind = 'signup'")
        .select(*REQUEST_ORDER, *PROFILE_COLUMNS)
        .distinct()
    )
    incomplete_df = signups.filter(f"NOT ({HAS_CREDENTIALS})").selectExpr(
        "request_id",
        *PROFILE_COLUMNS,
        "if(email IS NULL, 'email_null', 'password_null') AS motivo",
    )
    is_duplicate_sql = "NOT taken AND winner.request_id != request_id"
    resolved_df = resolve_key_conflicts(
        accounts, signups.filter(HAS_CREDENTIALS), "email", REQUEST_ORDER
    ).selectExpr(
        "request_id",
        *PROFILE_COLUMNS,
        f"CASE WHEN taken THEN 'already_registered' WHEN {is_duplicate_sql} THEN 'duplicate_in_batch' END"
        " AS motivo",
        f"CASE WHEN {is_duplicate_sql} THEN winner.request_id END AS aceito_id",
    )
    return resolved_df.unionByName(incomplete_df, allowMissingColumns=True)


def get_rejected_signups(validated_df: DataFrame) -> DataFrame:
    """Filter the output of `validate_signups` to the rejected sign-ups."""
    return validated_df.filter("motivo IS NOT NULL").select(
        "request_id", "email", "motivo", "aceito_id"
    )


def replay(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each request's outcome (`resultado`) as if applied sequentially in time order.

    No loop is needed: an email is registered after any valid sign-up and unregistered after any
    erasure, regardless of prior state. Each request therefore depends only on the last such event.
    """
    new_state_sql = (
        f"CASE WHEN {VALID_SIGNUP} THEN true WHEN kind = 'erase' THEN false END"
    )
    events = (
        requests.select(*REQUEST_ORDER, "kind", *PROFILE_COLUMNS)
        .distinct()
        .selectExpr("*", f"{new_state_sql} AS registers")
        # Stored accounts have no request time, so they sort before every request.
        .unionByName(accounts.selectExpr("email", "true AS registers").distinct(), True)
    )
    prior_state_df = add_previous_non_null(
        events, "email", REQUEST_ORDER, "registers", into="registered"
    )
    outcome_sql = """CASE kind
        WHEN 'signup' THEN CASE WHEN registers IS NULL THEN 'invalid'
                                WHEN registered THEN 'duplicate' ELSE 'created' END
        WHEN 'erase' THEN if(registered, 'erased', 'unknown')
        WHEN 'login' THEN if(registered, 'found', 'unknown')
        ELSE 'ignored' END"""
    return prior_state_df.filter("request_id IS NOT NULL").selectExpr(
        *REQUEST_ORDER, "kind", *PROFILE_COLUMNS, f"{outcome_sql} AS resultado"
    )


def get_net_changes(outcomes: DataFrame) -> DataFrame:
    """Return the latest change per email ('created' or 'erased') from the replayed requests."""
    latest_sql = f"max_by(struct(resultado, nome_completo, hashed_password), {REQUEST_ORDER_SQL}) AS last"
    changes = outcomes.filter("resultado IN ('created', 'erased')")
    return changes.groupBy("email").agg(expr(latest_sql)).select("email", "last.*")


def audit(accounts: DataFrame) -> DataFrame:
    """Return each account's `ACCOUNT_RULES` violations and its duplicate email counts.

    `iguais` counts other accounts with an identical email. `parecidas` counts those differing only
    in surrounding spaces or ASCII case; these violate no rule, but a login will not match them.
    """
    normalized_email = translate(trim("email"), ascii_uppercase, ascii_lowercase).alias(
        "folded"
    )
    exact_counts = accounts.groupBy("email", normalized_email).agg(
        expr("count(*) AS same")
    )
    normalized_counts = (
        exact_counts.groupBy("folded")
        .agg(expr("sum(same) AS alike"))
        .filter("alike > 1")
    )
    duplicate_counts = skew_join(exact_counts, normalized_counts, "folded")
    accounts_with_counts = skew_join(
        accounts, duplicate_counts, "email", "left"
    ).withColumns(
        {
            "iguais": expr("zeroifnull(same - 1)"),
            "parecidas": expr("zeroifnull(alike - same)"),
        }
    )
    rules = {name: expr(rule) for name, rule in ACCOUNT_RULES.items()}
    flagged_df = flag_constraint_violations(accounts_with_counts, rules)
    return flagged_df.select("id", "email", "iguais", "parecidas", "valido", "motivos")


def deduplicate_by_email(accounts: DataFrame, *value_cols: str) -> DataFrame:
    """Keep the oldest account (lowest `id`) per email, since files do not enforce uniqueness."""
    oldest = expr(f"min_by(struct({', '.join(value_cols)}), id) AS oldest")
    return accounts.groupBy("email").agg(oldest).select("email", "oldest.*")

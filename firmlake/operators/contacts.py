"""Group companies connected by shared email addresses and phone numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmlake import functions as fn
from firmlake.operators.components import connected_components
from firmlake.operators.gold import KEY
from firmlake.workspace import discard, stage


def find_contact_groups(raw_establishments: DataFrame) -> DataFrame:
    """Return each company with its contact group's smallest key (`grupo`) and size (`tamanho`).

    Aggregates are staged before being joined back so that Spark can split skewed keys, such as a
    shared bookkeeper's address or a very large group, across tasks.
    """
    email = "nullif(lower(trim(email)), '')"
    area_code = "nullif(trim(ddd_1), '')"
    phone_number = "nullif(trim(telefone_1), '')"
    establishments = raw_establishments.withColumn(KEY, fn.normalize_key(KEY)).filter(
        f"{KEY} IS NOT NULL"
    )
    # Emails use an empty area code, so they cannot collide with phone numbers.
    contacts = establishments.selectExpr(
        KEY, f"stack(2, '', {email}, {area_code}, {phone_number}) AS (area, address)"
    )
    staged_contacts = stage(contacts.dropna().distinct())
    # Link companies sharing a contact to the one with the smallest key instead of pairwise.
    hubs = stage(
        staged_contacts.frame.groupBy("area", "address")
        .agg(expr(f"min({KEY}) AS hub"), expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    edges = staged_contacts.frame.join(hubs.frame, ["area", "address"]).select(
        KEY, "hub"
    )
    members = connected_components(edges).frame.toDF(KEY, "component")
    discard(staged_contacts, hubs)
    groups = members.groupBy("component").agg(
        expr(f"min({KEY}) AS grupo"), expr("count(*) AS tamanho")
    )
    return (
        establishments.select(KEY)
        .distinct()
        .join(members.join(stage(groups).frame, "component"), KEY, "left")
        .selectExpr(
            KEY, f"coalesce(grupo, {KEY}) AS grupo", "coalesce(tamanho, 1) AS tamanho"
        )
    )

"""Purchases and loans under user ids that nobody registered: whom they most likely belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import nonblank
from spendlens.plans.lending import LOANS_SQL, PURCHASES_SQL
from spendlens.runtime import run_folder, write_and_reload


def _without_padding(uid: str) -> Column:
    """The id without surrounding white space and then without leading zeros."""
    return F.regexp_replace(F.regexp_replace(uid, r"^\s+|\s+\z", ""), "^0+", "")


def _each_place(uid: str, *forms: tuple[str, str, str]) -> Column:
    """For every place ``i`` of the id, each of ``forms``: its kind, the place that must agree, and the text that must."""
    structs = ", ".join(f"struct('{kind}' AS kind, {place} AS place, {text} AS form)" for kind, place, text in forms)
    return F.expr(f"flatten(transform(sequence(1, length({uid})), i -> array({structs})))")


# The text without its character at ``i``, and with that character and the next one swapped.
_SHORTER = "concat(left({0}, i - 1), substring({0}, i + 1))"
_SWAPPED = "concat(left({0}, i - 1), substring({0}, i + 1, 1), substring({0}, i, 1), substring({0}, i + 2))"


def one_edit_apart(unknown: DataFrame, registered: DataFrame) -> DataFrame:
    """``(uid, near)``: registered ids that one inserted, deleted, changed or swapped character makes of each unknown one.

    Each kind of edit is an equality of texts, so the ids meet in one join and need no further
    comparison: what is left of both without the same place (a change), one id and the other
    without a character (a deletion or an insertion), one id and the other with two neighbours swapped.
    Few ids can share such a text, however many there are.
    """
    shorter, swapped = _SHORTER.format("uid"), _SWAPPED.format("uid")
    whole = lambda kind: F.array(F.struct(F.lit(kind).alias("kind"), F.lit(0).alias("place"), F.col("uid").alias("form")))
    left = F.concat(_each_place("uid", ("changed", "i", shorter), ("whole", "0", shorter), ("whole", "0", swapped)), whole("shorter"))
    right = F.concat(_each_place("uid", ("changed", "i", shorter), ("shorter", "0", shorter)), whole("whole"))
    sought = unknown.select("uid", F.inline(left))
    known = registered.select(F.col("uid").alias("near"), F.inline(right))
    return sought.join(known, ["kind", "place", "form"]).select("uid", "near").distinct()


def link_unregistered_uids(profiles: DataFrame, purchases: DataFrame, loans: DataFrame) -> DataFrame:
    """Unregistered ids of purchases and loans, each with the registered user it most likely misspells.

    Ids that differ in padding alone (basis ``format``) go before ids one edit apart (``edit``), which are sought
    only if there are none of the former. ``candidates`` counts the users found; a link is made only to a single one.
    """
    bought, lent, users = (df.select(nonblank("uid").alias("uid")).where("uid is not null") for df in (purchases, loans, profiles))
    rows = bought.unionByName(lent).withColumn("row", F.lit(1)).unionByName(users, allowMissingColumns=True)
    ids = rows.groupBy("uid").agg(F.count("row").alias("rows"), (F.count("row") < F.count("*")).alias("registered"))
    ids = write_and_reload(ids.withColumn("form", _without_padding("uid")), run_folder(profiles.sparkSession, "ids"))
    registered, unknown = ids.where("registered"), ids.where("not registered")

    found = lambda near: (F.count("*").alias("candidates"), F.min(near).alias("only"))
    forms = registered.groupBy("form").agg(*found("uid"))
    padded = unknown.join(forms, "form").select("uid", "rows", "candidates", "only", F.lit("format").alias("basis"))
    others = unknown.join(registered, "form", "left_anti")
    edits = one_edit_apart(others.select("uid"), registered.select("uid")).groupBy("uid").agg(*found("near"))
    edited = others.join(edits, "uid", "left").select("uid", "rows", "candidates", "only", F.lit("edit").alias("basis"))
    single = F.col("candidates") == 1
    return padded.unionByName(edited).select(
        "uid", "rows", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(single, F.col("only")).alias("linked_uid"), F.when(single, F.col("basis")).alias("basis"),
    )


# Oracle SQL (DuckDB): every unregistered id against every registered one.
_FORM = r"regexp_replace(regexp_replace({0}, '^\s+|\s+$', '', 'g'), '^0+', '')"
LINK_UNREGISTERED_UIDS_SQL = f"""
WITH k AS (SELECT DISTINCT uid FROM user_profiles WHERE uid <> ''),
 u AS (SELECT uid, COUNT(*) AS n FROM (SELECT uid FROM ({PURCHASES_SQL}) x UNION ALL SELECT uid FROM ({LOANS_SQL}) y) z
       WHERE uid <> '' AND uid NOT IN (SELECT uid FROM k) GROUP BY uid),
 c AS (SELECT u.uid, k.uid AS near, {_FORM.format('u.uid')} = {_FORM.format('k.uid')} AS padded FROM u, k
       WHERE {_FORM.format('u.uid')} = {_FORM.format('k.uid')} OR damerau_levenshtein(u.uid, k.uid) = 1),
 b AS (SELECT uid, bool_or(padded) AS padded FROM c GROUP BY uid),
 f AS (SELECT uid, COUNT(*) AS candidates, MIN(near) AS near, padded FROM c JOIN b USING (uid, padded) GROUP BY uid, padded)
SELECT u.uid, n AS rows, COALESCE(candidates, 0) AS candidates, CASE WHEN candidates = 1 THEN near END AS linked_uid,
       CASE WHEN candidates = 1 THEN CASE WHEN padded THEN 'format' ELSE 'edit' END END AS basis
FROM u LEFT JOIN f USING (uid)"""

"""Secret scan with corpus-wide ownership, in DataFrame functions only.

Patterns find candidate credentials with their places in the text. Over the
whole corpus, the hash of each candidate is counted by distinct repositories
and owners: a key that many owners have is a copied example; one that belongs to
one or two owners looks live. Only candidates are shuffled, never texts, and
counts are combined by (candidate, owner, repository) first, so an example that
a third of all documents quote is no burden for one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import text_rows
from reelhouse.session import materialize

# kind: (pattern, group that holds the secret, fewest characters of that group)
BASE_KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Formats that services give their keys; reported only if they look live.
SERVICE_KINDS = {
    "service": (r"(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|[rs]k_live_[A-Za-z0-9]{20,}"
                r"|eyJ[A-Za-z0-9_-]{16,}\.eyJ[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,})", 0, 24),
}
KINDS = BASE_KINDS | SERVICE_KINDS


def _matches(kind: str) -> Column:
    """The matches of one kind in ``text``: length of the gap before each, its length and its secret."""
    pattern, group, _ = KINDS[kind]
    p = F.lit(pattern)
    gaps = F.split("text", pattern, -1)
    whole = F.regexp_extract_all("text", p, F.lit(0))
    return F.when(F.col("text").rlike(pattern), F.transform(
        F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), F.regexp_extract_all("text", p, F.lit(group)).alias("value")),
        lambda m: F.struct(F.lit(kind).alias("kind"), F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("width"),
                           m["value"].alias("value"))))


def candidates(rows: DataFrame) -> DataFrame:
    """One row per candidate of ``rows`` (``doc_id``, ``text``, ``repo``, ``owner``).

    ``start`` and ``end`` count code points from 0, the end exclusive.
    ``text_key`` tells different texts of one ``doc_id`` apart.
    """
    found = rows.where(F.greatest(*[F.col("text").rlike(p) for p, _, _ in KINDS.values()]))
    keyed = found.withColumn("text_key", F.xxhash64("text"))
    each = None
    for kind in KINDS:
        part = keyed.select("doc_id", "text_key", "repo", "owner", F.posexplode(_matches(kind)).alias("at", "m"))
        part = part.select("doc_id", "text_key", "repo", "owner", "at", "m.*").where(F.col("width").isNotNull())
        each = part if each is None else each.unionByName(part)
    before = Window.partitionBy("doc_id", "text_key", "repo", "owner", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.col("width")).over(before)
    least = F.create_map(*[F.lit(x) for k, (_, _, n) in KINDS.items() for x in (k, n)])
    # distinct: a repeated row would otherwise shift the sums of its twin.
    return each.distinct().withColumn("end", end).where(F.length("value") >= least[F.col("kind")]).select(
        "doc_id", "text_key", "repo", "owner", "kind", (F.col("end") - F.col("width")).alias("start"), "end",
        F.sha2("value", 256).alias("secret"))


def with_ownership(found: DataFrame, max_owners: int = 2) -> DataFrame:
    """Add how many owners and repositories have the secret, and whether it looks ``live``."""
    each = found.groupBy("secret", "owner", "repo").agg(F.count(F.lit(1)).alias("n"))
    by_owner = each.groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("repos"))
    totals = by_owner.groupBy("secret").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("repos").alias("n_repos"))
    return found.join(totals, "secret").withColumn("live", F.col("n_owners") <= max_owners)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id",
                 owner_col: str = "source", max_owners: int = 2) -> DataFrame:
    """``doc_id``, ``text_key`` and the sorted ``found`` spans of each text that has any.

    A span has ``start``, ``rank`` (order of its kind), ``end``, ``kind``,
    ``n_owners``, ``n_repos`` and ``live``. Null and empty texts have none; a
    null owner or repository counts as one more. Repeated rows are found once.
    """
    rows = text_rows(docs, id_col, text_col, repo=repo_col, owner=owner_col)
    # Stored, as they are used twice: the patterns run over every text once.
    spans = with_ownership(materialize(candidates(rows), "secret-candidates"), max_owners)
    spans = spans.where(F.col("live") | F.col("kind").isin(*BASE_KINDS))
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", "kind", "n_owners", "n_repos", "live")
    return spans.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(span)).alias("found"))


def attach_secrets(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``found`` of ``find_secrets``: an empty list where there is nothing."""
    spans = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("found").alias("_found"))
    # The hash is computed before the shuffle, which then carries the text only if it is still needed.
    keyed = docs.withColumn("_own", F.xxhash64(F.col(f"`{text_col}`")))
    same = F.col(f"`{id_col}`").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_key"))
    none = F.array().cast(found.schema["found"].dataType)
    return keyed.join(spans, same, "left").withColumn("found", F.coalesce("_found", none)).drop(
        "_own", "_id", "_key", "_found")


def masked(text: Column, found: Column, mask: str = "[secret]") -> Column:
    """``text`` with every live span of ``found`` replaced; overlapping spans are joined."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= done["at"], F.concat(
            text.substr((done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")), F.lit(mask)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.concat(done["parts"], F.array(F.coalesce(gap, F.lit("")))).alias("parts"))

    def finish(done: Column) -> Column:
        rest = text.substr((done["at"] + 1).cast("int"), F.length(text))
        return F.concat(F.array_join(done["parts"], ""), rest)

    live = F.filter(found, lambda s: s["live"])
    return F.when(F.size(live) > 0, F.aggregate(live, start, step, finish)).otherwise(text)

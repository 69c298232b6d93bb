"""Find secrets in every version of every text with an incremental blob ledger.

A text is a blob, addressed by its SHA-256. The ledger is a Parquet table with a
row for each blob and rule version scanned so far, including those without a
finding. A run scans only the pairs of blob and rule version that the ledger
lacks, each blob once however many paths hold it, and then joins the ledger's
findings back to all paths.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEDGER_COLUMNS = ("blob_id", "rule", "version", "spans")


class Rule(NamedTuple):
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1
    #: A cheap pattern found in every text that has a match to keep.
    hint: str | None = None


ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    Rule("assign", ASSIGN, group=2, least=12, hint=r"""(?i:word|passwd|secret|token|key)["']?\x20*[:=]"""),
    Rule("access", r"AKIA[A-Z0-9]+", least=18, hint="AKIA[A-Z0-9]{14}"),
    Rule("hex", r"[0-9a-f]+", least=16, hint="[0-9a-f]{16}"),
)

KEY_BEGIN = "-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"
#: What stands between the lines of a key, also of one that is quoted, escaped or in a comment.
_BREAK = r"""(?:\\++[rn]|[\s"',+>#*|])++"""
_BASE64 = "[A-Za-z0-9+/=]"
#: A private key up to its END line or, without one, to the end of its base64 lines, the last of which may be short.
#: Possessive quantifiers keep Java from recursing over long keys.
PRIVATE_KEY = (
    rf"{KEY_BEGIN}(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    rf"|(?:{_BREAK}[A-Z][A-Za-z-]*+: [^\r\n\\]*+)*+(?:{_BREAK}{_BASE64}{{16,}}+)++(?:{_BREAK}{_BASE64}++(?![^\r\n\\\"',]))?+)?+"
)

#: Kinds whose fixed beginnings mark them as credentials.
RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY, version=2, hint=KEY_BEGIN),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def _hits(text: Column, rule: Rule) -> Column:
    """Per match: the length of the text since the last one, its own length, and whether it counts."""
    pattern = F.lit(rule.pattern)
    kept = lambda hit: F.length(F.regexp_extract(hit, rule.pattern, rule.group)) >= rule.least
    found = F.zip_with(
        F.split(text, rule.pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, hit: F.struct(
            F.length(gap).alias("gap"), F.length(hit).alias("length"), F.coalesce(kept(hit), F.lit(False)).alias("kept")
        ),
    )
    return F.when(text.rlike(rule.hint or rule.pattern), F.filter(found, lambda x: x["length"].isNotNull()))


def _read_ledger(versions: DataFrame, path: str) -> DataFrame | None:
    try:
        return versions.sparkSession.read.parquet(path).dropDuplicates(["blob_id", "rule", "version"])
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of ``blob_id, text, seen``: all ``rules`` that ``seen`` doesn't name."""
    scans = F.array(
        *[
            F.when(
                ~F.array_contains("seen", f"{r.kind}@{r.version}"),
                F.struct(
                    F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version"), _hits(F.col("text"), r).alias("hits")
                ),
            )
            for r in rules
        ]
    )
    scanned = (
        blobs.select("blob_id", F.explode(scans).alias("s"))
        .where("s is not null")
        .select("blob_id", "s.rule", "s.version", "s.hits")
        .dropDuplicates(["blob_id", "rule", "version"])
    )
    so_far = Window.partitionBy("blob_id", "rule", "version").orderBy("at")
    end = F.sum(F.col("hit.gap") + F.col("hit.length")).over(so_far)
    spans = (
        scanned.select("blob_id", "rule", "version", F.posexplode_outer("hits").alias("at", "hit"))
        .select("blob_id", "rule", "version", "hit", end.alias("end"))
        .withColumn(
            "span", F.when(F.col("hit.kept"), F.struct((F.col("end") - F.col("hit.length")).alias("start"), "end"))
        )
    )
    return spans.groupBy("blob_id", "rule", "version").agg(F.array_sort(F.collect_list("span")).alias("spans"))


def scan_history(
    versions: DataFrame, ledger: str, *, path: str = "path", text: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``path, blob_id, findings`` for each row of ``versions``; new scans are added to the ``ledger``.

    ``findings`` lists ``start, place, kind, end`` in order of start, then of the
    rules; positions count code points and the end is exclusive. Null text is
    scanned as empty. Rows with a null path or repeated rows keep one result
    each. Raise a rule's ``version`` when its pattern changes: the next run scans
    all blobs for that rule alone. Only the two named columns are read.
    """
    named = versions.select(F.col(path).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "blob_id", F.unhex(F.sha2("text", 256))
    )
    copy = F.coalesce(F.col("path").cast("string"), F.lit(""))
    known = _read_ledger(versions, ledger)
    wanted = [f"{r.kind}@{r.version}" for r in rules]

    chosen = named.groupBy("blob_id").agg(F.min(copy).alias("copy"))
    if known is None:
        chosen = chosen.withColumn("seen", F.array().cast("array<string>"))
    else:
        name = F.concat_ws("@", "rule", "version")
        seen = known.where(name.isin(wanted)).groupBy("blob_id").agg(F.collect_set(name).alias("seen"))
        chosen = (
            chosen.join(seen, "blob_id", "left")
            .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
            .where(F.size("seen") < len(wanted))
        )
    unseen = named.withColumn("copy", copy).join(chosen.hint("shuffle_hash"), ["blob_id", "copy"])
    _scan(unseen, rules).write.mode("append").parquet(ledger)

    place = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("rule"))
    findings = (
        _read_ledger(versions, ledger)
        .where(F.concat_ws("@", "rule", "version").isin(wanted) & (F.size("spans") > 0))
        .select("blob_id", "rule", place.alias("place"), F.explode("spans").alias("span"))
        .groupBy("blob_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("span.start", "place", F.col("rule").alias("kind"), "span.end"))
            ).alias("findings")
        )
        .checkpoint()  # Read from there, the join can split a blob that very many paths share.
    )
    empty = F.array().cast(findings.schema["findings"].dataType)
    return (
        named.select("path", "blob_id")
        .join(findings, "blob_id", "left")
        .select("path", "blob_id", F.coalesce("findings", empty).alias("findings"))
    )


def redact(text: str | Column, findings: str | Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch that ``findings`` cover replaced by ``mark``; overlapping ones become one."""
    text, findings = (F.col(c) if isinstance(c, str) else c for c in (text, findings))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def skip(state: Column, f: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (f["start"] - state["at"]).cast("int"))
        done = F.when(f["start"] < state["at"], state["done"]).otherwise(F.concat(state["done"], gap, F.lit(mark)))
        return F.struct(F.greatest(state["at"], f["end"]).cast("long").alias("at"), done.alias("done"))

    rest = lambda state: F.concat(state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(findings) > 0, F.aggregate(findings, start, skip, rest)).otherwise(text)

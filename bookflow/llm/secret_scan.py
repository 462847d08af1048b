"""Secret scanning with a ledger of scanned texts, addressed by their content."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookflow.config import checkpoint_root


class SecretRule(NamedTuple):
    """A pattern for one kind of secret; a match counts if ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
# A value that ends in a name hides the value assigned to that name: secret=token: abcdefgh. The
# bound keeps the work linear where a text repeats a name; longer chains match from a later name.
_CHAINED = f"{_NAME}(?:{_VALUE}*?{_NAME}(?={_VALUE}{{6}}|{_VALUE}*?{_NAME})){{1,99}}+{_VALUE}{{6,}}"
# A PEM key from its BEGIN line to the END line before any other block, else to the last of its base64 lines.
# Line breaks can be escaped, as in JSON. Possessive repeats keep the work linear in the text.
_BREAK = r"(?:\r?\n|\\[nr])"
_PRIVATE = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:"
    r"(?:[^-]|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    rf"|(?:(?:\s|{_BREAK})*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:(?:\s|{_BREAK})*+(?:[A-Za-z0-9+/=]{{20,}}+|[A-Za-z]*+[0-9+/=][A-Za-z0-9+/=]*+)"
    rf"|{_BREAK}[\x20\t]*+[A-Za-z]++(?=[\x20\t]*+(?:{_BREAK}|[\"']|\z)))*+)"
)
RULES = (
    SecretRule("assign", f"{_NAME}({_VALUE}+)", group=1, least=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private", _PRIVATE),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]*"),
    SecretRule("hosted", r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_)[A-Za-z0-9_-]{16,}"),
    SecretRule("chained", _CHAINED),
)
# Scans are repeated for texts whose ledger rows carry another version.
RULES_VERSION = "3"


def content_address(text: Column) -> Column:
    """SHA-256 of a text in hexadecimal; null counts as the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(documents: DataFrame, ledger: DataFrame | None = None, rules: Sequence[SecretRule] = RULES,
                version: str = RULES_VERSION) -> DataFrame:
    """Ledger rows for the texts of ``documents (text)`` that ``ledger`` lacks in this rules version.

    A row is ``(blob, version, findings)``: the content address and an array of
    ``(start, kind_order, end, kind)`` in text order, in code points with the end excluded. Each
    distinct text is scanned once, however many documents or historical versions hold it;
    texts without findings get a row too. Per kind, matches are the leftmost that do not overlap.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(content_address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        texts = texts.join(ledger.where(F.col("version") == version).select("blob"), "blob", "left_anti")
    texts = texts.groupBy("blob").agg(F.first("text").alias("text"))
    text = F.col("text")
    hits = []
    for order, rule in enumerate(rules):
        found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
        kept = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
        hits.append(F.when(F.size(found) > 0, F.struct(
            F.lit(order).alias("kind_order"), F.lit(rule.kind).alias("kind"), F.lit(rule.least).alias("least"),
            F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                         F.transform(found, F.length).alias("size"),
                         F.transform(kept, F.length).alias("value")).alias("matches"))))
    scanned = texts.select("blob", F.filter(F.array(*hits), lambda hit: hit.isNotNull()).alias("hits")).checkpoint()
    before = Window.partitionBy("blob", "kind_order").orderBy("at")
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(before).cast("int")
    spans = (scanned.select("blob", F.explode("hits").alias("hit"))
             .select("blob", "hit.kind_order", "hit.kind", "hit.least", F.posexplode("hit.matches").alias("at", "match"))
             .where("match.size IS NOT NULL").withColumn("end", end).where("match.value >= least")
             .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
                 (F.col("end") - F.col("match.size")).alias("start"), "kind_order", "end", "kind"))).alias("findings")))
    none = F.array().cast("array<struct<start: int, kind_order: int, end: int, kind: string>>")
    return (scanned.select("blob").join(spans, "blob", "left")
            .select("blob", F.lit(version).alias("version"), F.coalesce("findings", none).alias("findings")))


def with_findings(documents: DataFrame, ledger: DataFrame, version: str = RULES_VERSION) -> DataFrame:
    """``documents`` with the ``findings`` of their texts from the ledger; null where not scanned."""
    known = ledger.where(F.col("version") == version).select(F.col("blob").alias("_blob"), "findings")
    return (documents.drop("findings").withColumn("_address", content_address(F.col("text")))
            .join(known, F.col("_address") == F.col("_blob"), "left").drop("_address", "_blob"))


def of_kinds(findings: Column, kinds: Sequence[str]) -> Column:
    """The findings of the given kinds."""
    return F.filter(findings, lambda f: f["kind"].isin(*kinds))


def span_list(findings: Column) -> Column:
    """Findings as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def redacted(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """``text`` with its findings replaced by ``mark``, one for findings that overlap."""
    # Patterns see invalid bytes as replacement characters, so positions count these.
    text = F.make_valid_utf8(text)

    def blank(done: Column, f: Column) -> Column:
        gap = F.concat(F.substring(text, done["at"] + 1, f["start"] - done["at"]), F.lit(mark))
        return F.struct(F.concat(done["text"], F.when(f["start"] < done["at"], "").otherwise(gap)).alias("text"),
                        F.greatest(done["at"], f["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.aggregate(findings, start, blank,
                       lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def without_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with the secrets in their texts blanked out and ``n_chars`` set to match.

    Documents without findings stay as they are.
    """
    ledger = scan_unseen(documents).where(F.size("findings") > 0).checkpoint()
    scanned = with_findings(documents.select("text", F.struct("*").alias("row")), ledger)
    found = F.col("findings").isNotNull()
    scanned = scanned.withColumn("text", F.when(found, redacted(F.col("text"), F.col("findings"))).otherwise(F.col("text")))
    changed = {"text": F.col("text"),
               "n_chars": F.when(found, F.length("text").cast("bigint")).otherwise(F.col("row").getField("n_chars"))}
    return scanned.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns])

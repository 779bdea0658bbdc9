"""Find credentials in texts: known forms by pattern, unknown ones by how random they look.

Three patterns find assignments of secrets, access keys and long hexadecimal
strings. Every other long run of key characters is judged by two first-order
character Markov models, one of random strings and one of ordinary identifiers:
it holds a secret when the log-likelihood ratio of its best stretch is high enough,
whatever ordinary text the run has around it, such as the folders of a path. Both
models are counted from labelled samples. All steps are DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stages import stored
from strata.session import new_workspace, read_table

_ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Kinds in the order in which spans at the same place are listed, with pattern, value group and least length.
KINDS = (
    ("assign", _ASSIGN, 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
_RUN = r"[A-Za-z0-9+/_=-]{16,}"
#: Log-likelihood ratio (nats) from which a stretch counts as random: e to this power to one.
RATIO = 15.0
#: Strings of each label that the models are counted from at most.
TRAINING_STRINGS = 50_000
#: Documents searched for ordinary identifiers, chosen by the hash of their id.
TRAINING_DOCUMENTS = 5_000
_SIDE = 96  # characters from the blank on; code - 32 is the row or column of the table

_SPANS = "array<struct<start:int,kind:int,stop:int,value:string>>"


def spans(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Leftmost matches that do not overlap, as places in code points, with the group's value.

    The text between matches gives the places: a match starts after all earlier
    gaps and matches. Matches whose value is shorter than ``least`` are passed over.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        stop = start + F.coalesce(F.char_length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"),
                        part["value"].alias("value"))
        keep = F.coalesce(F.char_length(part["value"]) >= least, F.lit(False))
        return F.struct(stop.alias("at"), F.when(keep, F.concat(done["out"], F.array(span)))
                        .otherwise(done["out"]).alias("out"))

    found = F.aggregate(parts, none, step, lambda done: done["out"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def ratio_table(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, from ``samples(value, secret)``.

    Counts are smoothed by one half. The result has one entry for each pair of
    printable ASCII characters, however many samples there are.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("at")
    pairs = samples.where("length(value) > 1").select("value", "secret", at).select(
        "secret", F.ascii(F.substring("value", F.col("at"), F.lit(1))).alias("a"),
        F.ascii(F.substring("value", F.col("at") + 1, F.lit(1))).alias("b"))
    counts = [[[0.5] * _SIDE for _ in range(_SIDE)] for _ in range(2)]
    printable = F.col("a").between(32, 127) & F.col("b").between(32, 127)
    for secret, a, b, n in pairs.where(printable).groupBy("secret", "a", "b").count().collect():
        counts[int(secret)][a - 32][b - 32] += n
    logs = [[[math.log(n / sum(row)) for n in row] for row in table] for table in counts]
    return [logs[1][a][b] - logs[0][a][b] for a in range(_SIDE) for b in range(_SIDE)]


def log_ratio(value: Column, table: list[float]) -> Column:
    """How much likelier the best stretch of a string is under the model of random strings (nats)."""
    pairs = F.split(F.lit(",".join(f"{x:.3f}" for x in table)), ",").cast("array<double>")
    code = lambda i: F.ascii(F.substring(value, i, F.lit(1))) - 32
    none = F.struct(F.lit(0.0).alias("here"), F.lit(0.0).alias("best"))

    def step(done: Column, i: Column) -> Column:
        # The stretch that ends here goes on from the one before, or starts anew where that one has lost all.
        here = F.greatest(done["here"] + F.get(pairs, code(i) * _SIDE + code(i + 1)), F.lit(0.0))
        return F.struct(here.alias("here"), F.greatest(done["best"], done["here"]).alias("best"))

    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), none, step,
                       lambda done: F.greatest(done["best"], done["here"]))


def training_samples(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Labelled strings: values that the patterns found, and words of documents where they found none."""
    secrets = (found.select(F.explode("base").alias("s")).select(F.col("s.value").alias("value"))
               .orderBy(F.xxhash64("value")).limit(TRAINING_STRINGS).withColumn("secret", F.lit(True)))
    clean = (found.where(F.size("base") == 0).select("doc_id").orderBy(F.xxhash64("doc_id"))
             .limit(TRAINING_DOCUMENTS))
    words = documents.join(F.broadcast(clean), "doc_id", "left_semi").select(
        F.explode(F.split("text", r"[^A-Za-z0-9+/_=-]+")).alias("value"))
    plain = (words.where("length(value) > 5").distinct().orderBy(F.xxhash64("value")).limit(TRAINING_STRINGS)
             .withColumn("secret", F.lit(False)))
    return secrets.union(plain)


def scan(documents: DataFrame, table: list[float] | None = None, *, ratio: float = RATIO) -> DataFrame:
    """``(doc_id, base, random)`` for every row of ``documents``.

    ``base`` has the patterns' spans and ``random`` those that the Markov models
    add outside them, each with start, kind, stop and value, in order. Without a
    ``table`` the models are counted from samples of the documents themselves. Null
    and empty texts have no spans; other columns are ignored.
    """
    workspace = new_workspace(documents.sparkSession, "secrets")
    text = F.coalesce("text", F.lit(""))
    base = [spans(text, pattern, group, least, k) for k, (_, pattern, group, least) in enumerate(KINDS)]
    found = stored(documents.select("doc_id", F.array_sort(F.concat(*base)).alias("base"),
                                    spans(text, _RUN, 0, 16, len(KINDS)).alias("runs")), workspace, "found")
    table = table or ratio_table(training_samples(documents.select("doc_id", "text"), found))
    apart = lambda run: ~F.exists("base", lambda b: (b["start"] < run["stop"]) & (run["start"] < b["stop"]))
    return found.select("doc_id", "base", F.filter(
        "runs", lambda run: apart(run) & (log_ratio(run["value"], table) >= ratio)).alias("random"))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    names = F.array(*[F.lit(k[0]) for k in KINDS], F.lit(RANDOM))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, and all places."""
    found = scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{name}") for k, (name, *_) in enumerate(KINDS)],
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "random"))).alias("spans"))

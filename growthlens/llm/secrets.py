"""Find credentials in texts: known shapes, and strings that only chance explains.

Known shapes are assignments to a secret's name, cloud access keys and long
hexadecimal runs. Beyond them, long tokens that mix letters and digits go
through a battery of randomness tests. Each token's alphabet is inferred
(hexadecimal, base 32, alphanumeric, base 64) and tested for

* uniform use of the alphabet (chi-squared),
* the number of runs of low and high characters,
* correlation between neighbouring characters.

The three p-values are combined by Fisher's method. A token made by people or
programs (an identifier, a path, a padded number) fails them, a key passes.
The threshold comes from the Benjamini-Hochberg rule over all tokens of the
corpus, per length class because long tokens are easier to tell apart: of the
tokens set aside as ordinary, at most the stated share is random in truth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.session import prepare

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Pattern and least length of the known shapes, in the order they are listed in.
SHAPES = {"assign": (ASSIGNMENT, 12), "access": (r"AKIA[A-Z0-9]+", 18), "hex": (r"[0-9a-f]{16,}", 16)}
#: A token of 20 or more characters with a digit in it.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}"
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Largest lengths of the classes that get a threshold of their own.
LENGTH_CLASSES = (24, 32, 40, 64, 128)
SPANS = "array<struct<start:int,end:int,rank:int,kind:string>>"


def _located(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches with their start, counted in characters."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,hit:string>>)").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        return F.struct(
            (begin + F.length(pair["hit"])).alias("at"),
            F.concat(state["found"], F.array(F.struct(begin.alias("start"), pair["hit"].alias("hit")))).alias("found"),
        )

    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    return F.aggregate(pairs, start, step, lambda s: s["found"])


def known_spans(text: Column) -> Column:
    """Spans of the known shapes as (start, end, rank, kind)."""
    found = []
    for rank, (kind, (pattern, least)) in enumerate(SHAPES.items()):
        value = (lambda h: F.regexp_extract(h, ASSIGNMENT, 2)) if kind == "assign" else (lambda h: h)
        spans = F.transform(
            F.filter(_located(text, pattern), lambda m: F.length(value(m["hit"])) >= least),
            lambda m: F.struct(m["start"].alias("start"), (m["start"] + F.length(m["hit"])).alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind")),
        )
        found.append(F.when(text.rlike(pattern), spans).otherwise(F.expr(f"cast(array() as {SPANS})")))
    return F.concat(*found)


def _tail(z: Column) -> Column:
    """Chance of a normal value above ``z``."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z)))


def randomness(token: Column) -> Column:
    """Chance that a random string over the token's alphabet looks at least as regular as the token."""
    alphabet = (
        F.when(token.rlike("^[0-9a-f]+$"), DIGITS + LOWER[:6])
        .when(token.rlike("^[0-9A-F]+$"), DIGITS + UPPER[:6])
        .when(token.rlike("^[A-Z2-7]+=*$"), UPPER + "234567")
        .when(token.rlike("^[A-Za-z0-9]+$"), DIGITS + UPPER + LOWER)
        .when(token.rlike("[_-]"), UPPER + LOWER + DIGITS + "-_")
        .otherwise(UPPER + LOWER + DIGITS + "+/")
    )
    token = F.regexp_replace(token, "=+$", "")
    base = F.struct(alphabet.alias("a"), token.alias("t"), F.split(token, "").alias("c"))

    def measure(s: Column) -> Column:
        places = F.transform(s["c"], lambda c: F.instr(s["a"], c).cast("double"))
        squares = F.aggregate(F.array_distinct(s["c"]), F.lit(0.0), lambda total, c: total + F.pow(F.length(s["t"]) - F.length(F.replace(s["t"], c, F.lit(""))), F.lit(2)))
        return F.struct(F.length(s["a"]).cast("double").alias("k"), F.length(s["t"]).cast("double").alias("n"), places.alias("p"), squares.alias("q"))

    def tests(m: Column) -> Column:
        n, k, places = m["n"], m["k"], m["p"]
        freedom = k - 1
        ratio = F.greatest(F.lit(1e-9), (m["q"] * k / n - n) / freedom)
        uniform = _tail((F.pow(ratio, F.lit(1 / 3)) - (1 - 2 / (9 * freedom))) / F.sqrt(2 / (9 * freedom)))
        pairs = F.arrays_zip(F.slice(places, F.lit(1), F.size(places) - 1).alias("x"), F.slice(places, F.lit(2), F.size(places) - 1).alias("y"))
        high = F.size(F.filter(places, lambda x: x > k / 2)).cast("double")
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["x"] > k / 2) != (p["y"] > k / 2)))
        expected = 2 * high * (n - high) / n + 1
        spread = F.sqrt(F.greatest(F.lit(0.25), (expected - 1) * (expected - 2) / (n - 1)))
        mean, width = (k + 1) / 2, (k * k - 1) / 12
        serial = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["x"] - mean) * (p["y"] - mean)) / width / F.sqrt(n - 1)
        chances = [uniform, 2 * _tail(F.abs((runs - expected) / spread)), 2 * _tail(F.abs(serial))]
        half = -sum(F.log(F.greatest(F.lit(1e-300), F.least(F.lit(1.0), p))) for p in chances)
        return F.exp(-half) * (1 + half + half * half / 2)

    # one-element arrays let an intermediate result be named and computed once
    return F.transform(F.transform(F.array(base), measure), tests)[0]


def _length_class(length: Column) -> Column:
    return sum((length > top).cast("int") for top in LENGTH_CLASSES)


def random_tokens(text: Column) -> Column:
    """Tokens of the text with their place, length class and combined p-value."""
    found = F.transform(
        F.filter(_located(text, TOKEN), lambda m: m["hit"].rlike("[A-Za-z]")),
        lambda m: F.struct(
            m["start"].alias("start"), (m["start"] + F.length(m["hit"])).alias("end"),
            _length_class(F.length(m["hit"])).alias("size"), randomness(m["hit"]).alias("p"),
        ),
    )
    return F.when(text.rlike(TOKEN), found).otherwise(F.expr("cast(array() as array<struct<start:int,end:int,size:int,p:double>>)"))


def ordinary_thresholds(tokens: DataFrame, share: float = 0.05) -> dict[int, float]:
    """Per length class, the largest p-value set aside as ordinary (Benjamini-Hochberg).

    p-values are counted in 20 bins per power of ten down to 1e-30, so the
    rule sees every token of the corpus through a table of fixed size.
    """
    t = tokens.select("size", F.greatest(F.lit(-600), F.ceil(20 * F.log10(F.greatest(F.lit(1e-300), "p")))).alias("bin"))
    counts: dict[int, list[tuple[int, int]]] = {}
    for size, bin_, n in t.groupBy("size", "bin").count().orderBy("size", "bin").collect():
        counts.setdefault(size, []).append((bin_, n))
    thresholds = {}
    for size, bins in counts.items():
        total, seen = sum(n for _, n in bins), 0
        thresholds[size] = -1.0
        for bin_, n in bins:
            seen += n
            if 10 ** (bin_ / 20) <= share * seen / total:
                thresholds[size] = 10 ** (bin_ / 20)
    return thresholds


def find_secrets(docs: DataFrame, text_col: str = "text", share: float = 0.05) -> DataFrame:
    """Add ``secret_spans``: (start, end, rank, kind) of every secret, in order of start and kind.

    Positions count characters from 0, the end is exclusive. The known shapes
    ``assign``, ``access`` and ``hex`` are always reported; ``random`` spans
    are added where they overlap none of them. NULL and empty texts have no
    spans; repeated rows get the same ones. The texts are read twice: once to
    set the thresholds, once to report.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    tokens = docs.select(F.explode(random_tokens(text)).alias("t")).select("t.*")
    limits = ordinary_thresholds(tokens, share)
    known = "_".join(["_known", *docs.columns])  # a name that no column has
    out = docs.withColumn(known, known_spans(text))
    if not limits:
        return out.withColumn("secret_spans", F.array_sort(F.col(f"`{known}`"))).drop(known)

    def kept(t: Column) -> Column:
        passes = F.lit(False)
        for size, p in limits.items():
            passes = passes | ((t["size"] == size) & (t["p"] > p))
        return passes & ~F.exists(F.col(f"`{known}`"), lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))

    rank = len(SHAPES)
    added = F.transform(F.filter(random_tokens(text), kept), lambda t: F.struct(t["start"], t["end"], F.lit(rank).alias("rank"), F.lit("random").alias("kind")))
    return out.withColumn("secret_spans", F.array_sort(F.concat(F.col(f"`{known}`"), added))).drop(known)


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by a mark; overlapping spans get one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, F.greatest(F.lit(0), span["start"] - state["at"]))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    cleaned = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known shapes, their digest, and all spans."""
    prepare(spark)
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    known = F.filter("secret_spans", lambda s: s["rank"] < len(SHAPES))

    def count(kind: str) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, SHAPES), F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined(F.col("secret_spans")).alias("spans"))

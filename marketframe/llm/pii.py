"""Personal data: plain patterns, extended by bootstrapped contextual extraction.

Emails, IP addresses, card and phone numbers have patterns of their own. Identifiers
without one are found by the company they keep. The plain finds are seeds; the words
before a seed are a lexical pattern ("reach me at"). Spark scores patterns and instances
against each other on their graph: a pattern is as reliable as the instances it brings, an
instance as reliable as its patterns (Pantel and Pennacchiotti, "Espresso", 2006). What
looks like an identifier behind a pattern of high confidence is reported with its kind, and
reliable finds are seeds for further patterns, until there are no new ones.
"""

from __future__ import annotations

import re
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.secret_scan import span_digest
from marketframe.llm.texts import map_rows
from marketframe.session import materialize

#: Kinds in reporting order.
KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What may be an identifier: a run of letters, digits and joints with a digit in it, or a handle such as @name or first.last.
_TOKEN = re.compile(r"(?<![^\s(\[<\"':=,;])(?:[A-Za-z_@#/+.:-]{0,1000}+[0-9][A-Za-z0-9_@#/+.:-]*|(?:@[A-Za-z]+|[A-Za-z]++[._#][A-Za-z]+)(?:[._#-][A-Za-z]+)*)")
_WORD = re.compile(r"[^\W\d_]+")
#: Characters before a find in which its pattern is looked for, and words of a pattern.
REACH, CONTEXT = 60, 3

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> list[Span]:
    """Addresses: a local part, ``@`` and a domain of at least two labels.

    Goes from one ``@`` to the next and back over the local part, so long runs without
    an ``@`` cost nothing.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append(("email", start, m.end()))
            done = m.end()
        at = text.find("@", max(done, at + 1))
    return found


def plain_finds(text: str) -> list[Span]:
    """Finds of the four plain patterns, by start and then kind."""
    digits = lambda m: "".join(c for c in m[0] if c.isdigit())
    found = emails(text)
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p) < 256 for p in (x.lstrip("0") or "0" for x in m[0].split(".")))]
    found += [("card", m.start(), m.end()) for m in _CARD.finditer(text) if 12 <= len(d := digits(m)) <= 19 and luhn(d)]
    found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def pattern_before(text: str, start: int) -> str | None:
    """The last words before a place, in lower case, or None if fewer than two stand near."""
    near = text[max(0, start - REACH):start]
    if "\n" in near.rstrip():
        near = near.rstrip().rpartition("\n")[2]
    words = _WORD.findall(near)[-CONTEXT:]
    return " ".join(words).lower() if len(words) > 1 else None


def mentions(text: str) -> list[tuple[str | None, int, int, str, str]]:
    """Plain finds and other identifier-like tokens: kind or None, start, end, pattern, instance.

    Plain finds come with an empty pattern if no words stand before them.
    """
    seeds = plain_finds(text)
    out = [(k, s, e, pattern_before(text, s) or "", text[s:e].lower()) for k, s, e in seeds]
    starts, ends = [s for _, s, _ in seeds], []
    for _, _, e in seeds:
        ends.append(max(e, ends[-1] if ends else 0))
    for m in _TOKEN.finditer(text):
        end = m.start() + len(m[0].rstrip(".:/-"))
        if end - m.start() < 5:
            continue
        i = bisect_right(starts, end - 1)
        if (not i or ends[i - 1] <= m.start()) and (pattern := pattern_before(text, m.start())):
            out.append((None, m.start(), end, pattern, text[m.start():end].lower()))
    return out


def pattern_scores(edges: DataFrame, rounds: int = 3) -> DataFrame:
    """``kind, pattern, confidence, seeds`` from edges ``pattern, instance, w, seed, trust``; a null ``seed`` is no seed.

    A seed has the reliability ``trust`` for its kind, anything else begins with 0. Each
    round, a pattern's confidence is the mean reliability of its instances, and the
    reliability of an instance that is no seed the mean confidence of its patterns, both
    weighted by ``w``. Every round is one pair of aggregations over edges, never over texts.
    """
    # only patterns with a seed of a kind can grow confident of it
    seeded = edges.where("seed is not null").groupBy("pattern", F.col("seed").alias("kind")).agg(F.count("*").alias("seeds"))
    own = (F.col("seed") == F.col("kind")).cast("double") * F.col("trust")
    graph = materialize(edges.join(seeded, "pattern").withColumn("own", own).withColumn("r", F.coalesce("own", F.lit(0.0))))
    mean = lambda c: F.sum(F.col(c) * F.col("w")) / F.sum("w")
    for left in range(rounds, 0, -1):
        patterns = graph.groupBy("kind", "pattern").agg(mean("r").alias("confidence"), F.max("seeds").alias("seeds"))
        if left > 1:
            scored = graph.drop("seeds", "r").join(patterns, ["kind", "pattern"])
            instances = scored.groupBy("kind", "instance").agg(mean("confidence").alias("mean"))
            graph = materialize(scored.join(instances, ["kind", "instance"]).withColumn("r", F.coalesce("own", "mean")).drop("mean", "confidence"))
    return patterns


def sure_patterns(found: DataFrame, confidence: float, seeds: int, rounds: int) -> DataFrame:
    """``kind, pattern, confidence`` of sure patterns from rows ``kind, pattern, instance``; a null kind is no plain find.

    Repeated rows are first counted into one edge of the graph, weighted by the logarithm of
    their number, so that one much-copied line doesn't decide. Plain finds are the first
    seeds. An instance behind a sure pattern becomes a seed too, wherever it stands, if the
    mean confidence of its patterns is at least ``confidence``. That may make other patterns
    sure, so scoring is repeated until it brings no new seed.
    """
    edges = materialize(found.where("pattern != ''").groupBy("pattern", "instance").agg(F.log1p(F.count("*")).alias("w"), F.max("kind").alias("seed"))
                        .withColumn("trust", F.when(F.col("seed").isNotNull(), 1.0)))
    sure, known = (F.col("confidence") >= confidence) & (F.col("seeds") >= seeds), None
    while True:
        scores = materialize(pattern_scores(edges, rounds))
        now = scores.where(sure).drop("seeds")
        known = now if known is None else materialize(known.unionByName(now).groupBy("kind", "pattern").agg(F.max("confidence").alias("confidence")))
        if now.isEmpty():
            return known
        trust = F.sum(F.col("confidence") * F.col("w")) / F.sum("w")
        new = materialize(edges.where("seed is null").drop("trust").join(scores, "pattern").groupBy("instance", "kind").agg(trust.alias("mean"), F.bool_or(sure).alias("held"))
                          .where(F.col("held") & (F.col("mean") >= confidence)).groupBy("instance").agg(F.max(F.struct("mean", "kind")).alias("new")))
        if new.isEmpty():
            return known
        edges = materialize(edges.join(new, "instance", "left").select("pattern", "instance", "w", F.coalesce("seed", "new.kind").alias("seed"), F.coalesce("trust", "new.mean").alias("trust")))


def personal_data(docs: DataFrame, confidence: float = 0.7, seeds: int = 5, rounds: int = 3) -> DataFrame:
    """Per document: ``doc_id, finds``, an array of ``kind, start, end, by_context`` in characters, end exclusive.

    Every text is read whole, once. Plain finds always stay. Identifier-like tokens are
    added, marked ``by_context``, where the pattern before them has at least ``confidence``
    for a kind and at least ``seeds`` different seeds, plain finds or reliable finds by
    context; of several such kinds the most confident counts.
    Null and empty texts have no finds. Each row is answered on its own, also where rows
    share an id or have none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, mentions array<struct<kind:string,start:bigint,end:bigint,pattern:string,instance:string>>"
    names = ("kind", "start", "end", "pattern", "instance")
    as_rows = lambda text: [dict(zip(names, m)) for m in mentions(text or "")]
    found = map_rows(docs.select("doc_id", "text"), lambda _, key, text: (key, as_rows(text)), schema)
    read = materialize(found.withColumn("row", F.monotonically_increasing_id()))
    every = read.select("row", F.inline("mentions"))
    sure = sure_patterns(every.select("kind", "pattern", "instance"), confidence, seeds, rounds)
    best = sure.groupBy("pattern").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
    order = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    keyed = lambda start, end, kind, context: F.struct(start.alias("start"), order[kind].alias("n"), end.alias("end"), kind.alias("kind"), F.lit(context).alias("by_context"))
    added = (every.where("kind is null").drop("kind").join(best, "pattern").groupBy("row")
             .agg(F.collect_set(keyed(F.col("start"), F.col("end"), F.col("kind"), True)).alias("added")))
    plain = F.transform(F.filter("mentions", lambda m: m.kind.isNotNull()), lambda m: keyed(m.start, m.end, m.kind, False))
    spans = F.array_sort(F.concat(plain, F.coalesce("added", F.filter(plain, lambda _: F.lit(False)))))
    finds = F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "by_context")]))
    return read.join(added, "row", "left").select("doc_id", finds.alias("finds"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: where it stands, with counts and a digest of what the plain patterns found."""
    found = personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", *[c.alias(n) for n, c in span_digest("finds", KINDS, lambda s: ~s.by_context).items()])

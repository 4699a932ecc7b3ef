"""Drops lines that nearly repeat another line of the corpus.

Signatures of short windows propose pairs, exact Jaccard similarity of character shingles confirms them, and one line of
every component of similar lines stays. Everything is a DataFrame expression: shingles are exploded and
reduced to their minima inside the scan's tasks, so they are never shuffled.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.components import connected_components
from tickweave.llm.tables import Scratch, pack

# A signature has 12 minima over windows of two words, or of ten bytes where words are few or long. Lines meet if two minima of
# the same group of three agree: a few changed characters leave many windows whole, while unrelated lines hardly ever share two.
MINIMA = 12
WINDOW = 10
BANDS = [pair for group in range(0, MINIMA, 3) for pair in combinations(range(group, group + 3), 2)]
SHORT = 16  # characters; shorter lines have few windows
WORDS = 16  # of 64 parities each; a power of two
HUBS = (8, 32)  # by pass
BLANK = "[\\\\x20\\\\x09-\\\\x0D]*"


def _shingles(line: str, size: int) -> str:
    """SQL array of start positions; a line shorter than a shingle is one shingle."""
    return f"sequence(0, greatest(char_length({line}) - {size}, 0))"


def _hashed(encoded: str, i: str, size: int) -> str:
    return f"xxhash64(substring({encoded}, 4 * {i} + 1, {4 * size}))"  # four bytes a character: no search for its place


def signatures(lines: DataFrame) -> DataFrame:
    """Least hash of every line's windows under each of MINIMA orders, by ``line_id``.

    An order is the hash combined with a constant by XOR: its least element is the hash nearest to the
    constant, which is a random window. Two short words stand in too many lines: they count only where nothing else does.
    Lines with few or long words have windows of bytes, those between have a signature of each kind, so that a
    changed space parts no lines. A short line is padded, so that its ends have windows of their own, and also
    has the ids of the line without its last (``head``) and its first character (``tail``).
    """
    pad = f"repeat('\\0', {WINDOW - 4})"
    short = f"char_length(line) between 5 and {SHORT - 1}"
    # Split and encoded in a step of its own: once a line, not once a window.
    cut = lines.select(
        "line_id", F.split("line", " ").alias("words"), F.expr("octet_length(line)").alias("size"),
        F.expr(f"encode(if(char_length(line) < {SHORT}, concat({pad}, line, {pad}), line), 'UTF-8')").alias("bytes"),
        F.expr(f"if({short}, xxhash64(left(line, char_length(line) - 1)), null)").alias("head"),
        F.expr(f"if({short}, xxhash64(substring(line, 2)), null)").alias("tail"))
    kinds = cut.select("*", F.explode(F.expr(
        "case when size(words) < 10 or size > 16 * size(words) then array(false) "
        "when size(words) < 16 or size > 12 * size(words) then array(false, true) else array(true) end")).alias("by_word"))
    windows = kinds.select("*", F.explode(F.expr(
        f"sequence(1, if(by_word, size(words) - 1, greatest(length(bytes) - {WINDOW - 1}, 1)))")).alias("i"))
    hashed = windows.select(
        "line_id", "by_word", "head", "tail",
        F.expr(f"cast(if(by_word, xxhash64(words[i - 1], words[i]), xxhash64(substring(bytes, i, {WINDOW}))) & {2 ** 30 - 1}L as int)").alias("h"),
        F.expr(f"if(by_word and octet_length(words[i - 1]) + octet_length(words[i]) < 8, {2 ** 30}, 0)").alias("last"))
    orders = [(k * 0x3FFFFFFF // MINIMA) ^ (k * 7919) for k in range(MINIMA)]
    return hashed.groupBy("line_id", "by_word").agg(
        F.max("head").alias("head"), F.max("tail").alias("tail"),
        *[F.min(F.col("h").bitwiseXOR(F.lit(m)).bitwiseOR(F.col("last"))).alias(f"s{k}") for k, m in enumerate(orders)]).drop("by_word")


def meeting_places(signed: DataFrame) -> DataFrame:
    """The buckets (``band``) of every line: one for each pair of minima, and for a short line its own id and those of its parts."""
    pairs = [F.xxhash64(F.lit(b), f"s{i}", f"s{j}") for b, (i, j) in enumerate(BANDS)]
    parts = F.expr("if(head is null, array(), array_distinct(array(line_id, head, tail)))")
    # 48 bits: enough to keep billions of buckets apart, and less to shuffle than 64.
    return signed.select("line_id", F.explode(F.concat(F.array(*pairs), parts)).alias("band")).select(
        "line_id", F.expr(f"band & {2 ** 48 - 1}L").alias("band"))


def shingle_hashes(line: str, size: int) -> str:
    """SQL array of the hashes of a line's shingles."""
    # An array of one gives the encoded line a name, so that it is encoded once and not for every shingle.
    return (f"transform(array(encode({line}, 'UTF-32')), bytes -> transform({_shingles(line, size)}, "
            f"i -> {_hashed('bytes', 'i', size)}))[0]")


def parities(lines: DataFrame, size: int) -> DataFrame:
    """By ``line_id``, the number of different shingles (``n``) and which of 64 * WORDS classes hold an odd number.

    Two lines differ in at least as many shingles as there are classes whose parity differs.
    """
    found = lines.select("line_id", F.explode(F.expr(f"array_distinct({shingle_hashes('line', size)})")).alias("h"))
    words = [F.expr(f"bit_xor(if(h & {WORDS - 1} = {w}, shiftleft(1L, cast(shiftright(h, 32) & 63 as int)), 0L))").alias(f"w{w}") for w in range(WORDS)]
    return found.groupBy("line_id").agg(F.count("*").alias("n"), *words).select(
        "line_id", "n", F.array(*[f"w{w}" for w in range(WORDS)]).alias("odd"))


def _may_resemble(x: str, y: str, similarity: float) -> str:
    """SQL condition on two rows of ``parities`` that every pair of this similarity meets, and few others."""
    differing = " + ".join(f"bit_count({x}.odd[{w}] ^ {y}.odd[{w}])" for w in range(WORDS))
    # A similarity of s lets (1 - s) / (1 + s) of both sets' shingles differ.
    return f"{differing} <= ({x}.n + {y}.n) * {(1 - similarity) / (1 + similarity) + 1e-9}"


def similar_pairs(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Pairs of line ids (``a``, ``b``) whose sets of shingles have at least this Jaccard similarity.

    ``n`` of a pair is the size of both sets together.
    """
    both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    # common / (n - common) >= similarity, written so that the sets are intersected once.
    common = f"size(array_intersect({shingle_hashes('line_a', size)}, {shingle_hashes('line_b', size)}))"
    return both.filter(F.expr(f"{common} * {1 + similarity} >= n * {similarity} - 1e-9")).select("a", "b")


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _hub_pairs(placed: DataFrame, odd: DataFrame, hubs: int, similarity: float, scratch: Scratch) -> DataFrame:
    """Pairs that may be similar, at most two for every line: the line with some hubs of its buckets.

    Hubs are picked at random, but alike in overlapping buckets. Lines of the lowest part of a bucket, mostly its
    largest, wait for the others to find them.
    """
    # XOR with a constant puts the ids, which are hashes, into another random order.
    orders = {f"h{k}": (hubs + k) * 0x1D872B41C3F9A065 & 0x7FFFFFFFFFFFFFFF for k in range(hubs)}
    low = placed.groupBy("band").agg(F.min("part").alias("low"), *[
        F.min(F.col("line_id").bitwiseXOR(F.lit(m))).alias(h) for h, m in orders.items()])
    low = low.select("band", "low", F.array_distinct(F.array(*[
        F.col(h).bitwiseXOR(F.lit(m)) for h, m in orders.items()])).alias("hubs"))
    near = placed.join(scratch.save(low), "band").filter("part > low").select("line_id", F.explode("hubs").alias("hub"))
    near = near.filter("line_id <> hub").distinct().join(odd.alias("x"), "line_id").join(odd.alias("y"), F.col("hub") == F.col("y.line_id"))
    hub = F.struct("hub", F.expr("x.n + y.n").alias("n"))
    near = near.filter(F.expr(_may_resemble("x", "y", similarity))).groupBy("x.line_id").agg(F.array(F.min(hub), F.max(hub)).alias("ends"))
    return near.select("line_id", F.explode("ends").alias("to")).select(*_ordered("line_id", "to.hub"), "to.n").distinct()


def line_components(lines: DataFrame, scratch: Scratch, size: int, similarity: float) -> DataFrame:
    """Component of every line that resembles a different one, as (``node``, ``component``).

    Lines meet in the buckets of their signature bands. In two passes, lines are compared with a few hubs of their
    buckets, which makes most of a large group one component through a number of comparisons that grows with its
    lines, not their pairs. Then all pairs of a bucket that are still in different components are compared, by the
    parities of their shingles first, which never rule out a similar pair. So every similar pair of a bucket ends in
    one component.
    """
    # Counted where they meet: nearly all buckets have one line, so a join with the others would send every row twice.
    met = meeting_places(signatures(lines)).withColumn("n", F.count("*").over(Window.partitionBy("band")))
    met = scratch.save(met.filter("n > 1").select("band", "line_id"))
    wanted = lines.select("line_id", "line").join(met.select("line_id").distinct(), "line_id", "left_semi")
    texts = scratch.save(wanted.dropDuplicates(["line_id"]))
    odd = scratch.save(parities(texts, size))

    placed, links = met.withColumn("part", F.col("line_id")), None
    for hubs in HUBS:
        found = similar_pairs(_hub_pairs(placed, odd, hubs, similarity, scratch), texts, size, similarity)
        links = scratch.save(links.union(found) if links else found)
        joined = connected_components(links, scratch)
        placed = met.join(joined, F.col("line_id") == F.col("node"), "left").select(
            "band", "line_id", F.coalesce("component", "line_id").alias("part"))
        mixed = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
        placed = scratch.save(placed.join(scratch.save(mixed.select("band")), "band"))

    placed = placed.join(odd, "line_id")
    apart = placed.alias("x").join(placed.alias("y"), F.expr(
        f"x.band = y.band and x.part < y.part and {_may_resemble('x', 'y', similarity)}"))
    apart = apart.select(*_ordered("x.line_id", "y.line_id"), F.expr("x.n + y.n").alias("n")).distinct()
    return connected_components(links.union(similar_pairs(apart, texts, size, similarity)), scratch)


def drop_repeated_lines(docs: DataFrame, shingle: int = 4, similarity: float = 0.8) -> DataFrame:
    """Keep one line of every group of equal or similar lines: the first by ``doc_id`` and place.

    Lines end at a line feed; lines without a word stay where they are. Similar means a Jaccard similarity of at
    least ``similarity`` between sets of ``shingle`` characters: a line of 40 characters may differ in one. Returns ``row``
    (the columns of ``docs``), ``n_lines``, ``n_dropped`` and ``kept``, the remaining text. A document that loses all its lines has an empty
    text. A null text stays null and has no lines. Documents without an id are returned whole and count for no
    other; rows that repeat an id lose the same lines. Lines are known by 64-bit hashes.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    packed = pack(docs)
    lines = packed.filter("row.doc_id is not null").select(
        F.col("row.doc_id").alias("doc_id"), F.posexplode(F.split("row.text", "\n")).alias("place", "line"))
    lines = lines.filter(F.expr(f"not line rlike '^{BLANK}$'")).withColumn("line_id", F.xxhash64("line"))
    parts = line_components(lines, scratch, shingle, similarity)
    seen = lines.select("doc_id", "place", "line_id").join(parts, F.col("line_id") == F.col("node"), "left").select(
        "doc_id", "place", F.coalesce("component", "line_id").alias("part"))
    seen = scratch.save(seen)
    firsts = scratch.save(seen.groupBy("part").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")).filter("n > 1"))
    repeated = seen.join(firsts, "part").groupBy("doc_id", "part").agg(
        F.collect_set("place").alias("places"), F.min("place").alias("first_place"), F.min("first_doc").alias("first_doc"))
    drops = repeated.select("doc_id", F.explode(F.expr(
        "if(first_doc < doc_id, places, array_remove(places, first_place))")).alias("place"))
    drops = drops.groupBy("doc_id").agg(F.collect_list("place").alias("drops"))
    joined = packed.join(drops, F.col("row.doc_id") == drops["doc_id"], "left").withColumn("_lines", F.split("row.text", "\n"))
    left = "array_except(sequence(0, size(_lines) - 1), drops)"
    return joined.select(
        "row", F.expr("cast(coalesce(size(_lines), 0) as bigint)").alias("n_lines"),
        F.expr("cast(coalesce(size(drops), 0) as bigint)").alias("n_dropped"),
        F.expr(f"if(drops is null, row.text, array_join(transform({left}, i -> _lines[i]), '\\n'))").alias("kept"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with their own columns and the remaining text; those left without a word go."""
    found = drop_repeated_lines(docs)
    row = F.col("row").withField("text", F.col("kept"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length("kept").cast(docs.schema["n_chars"].dataType))
    return found.filter(F.expr(f"n_dropped = 0 or not kept rlike '^({BLANK}\\n)*{BLANK}$'")).select(row.alias("row")).select("row.*")

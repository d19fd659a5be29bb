"""Fingerprints of documents from the words that follow common words.

Frequent short words (*anchors*) stand in every running text but hardly in menus, notices and
other boilerplate. They are taken from the corpus itself, for each script. A *spot* is the chain of
the first content words between two anchors, or of each part of a long stretch without one. The set of a text's spots is its fingerprint: an edited copy keeps most of them.
Two fingerprints are compared by Jaccard similarity, which cannot exceed the ratio of their sizes;
documents are partitioned by that bound before any are compared. Everything runs as column
expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from interaction_prep.operators.graph_algorithms import connected_components
from interaction_prep.operators.grid_join import grid_join
from interaction_prep.session import materialize

MARK = "\u0001"
# Content words without an anchor after which a new spot starts.
STRETCH = 16
# Sets in a share beyond which they are compared by their differences from its usual spots.
CROWD = 128


def plain_words(text: Column) -> Column:
    """The words of a text in lower case with single spaces between them; null counts as empty."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))


def common_words(docs: DataFrame, letters: int = 5, share: float = 0.01) -> list[str]:
    """The anchors of a corpus: words of at most ``letters`` letters that make up ``share`` or more
    of the short words of their script.

    Code points count as one script by 256, so there are at most ``1 / share`` words for each.
    """
    words = docs.select(F.explode(F.split(plain_words(F.col("text")), " ")).alias("word"))
    words = words.where(F.char_length("word").between(1, letters)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = materialize(words.withColumn("script", F.shiftright(F.ascii("word"), 8)))
    totals = words.groupBy("script").agg(F.sum("n").alias("total"))
    return sorted(r["word"] for r in words.join(totals, "script").where(F.col("n") >= share * F.col("total")).collect())


def spots(text: Column, anchors: list[str], chain: int = 2) -> Column:
    """Sorted distinct spots of a text, each as the 32-bit hash of at most ``chain`` content words.

    Case, punctuation and white space do not matter. The first word always counts as a content word,
    so only texts without letters and digits have no spots.
    """
    by_letter = groupby(sorted(set(anchors)), key=lambda word: word[0])
    any_anchor = "|".join(f"{first}(?:{'|'.join(word[1:] for word in words)})" for first, words in by_letter)
    marked = F.concat(F.lit(f"{MARK} "), plain_words(text))
    if anchors:
        marked = F.regexp_replace(marked, f"(?<!^{MARK}) (?:{any_anchor})(?= |$)", MARK)
    # Shorter runs get a second mark beside the anchor's, with nothing in between.
    marked = F.regexp_replace(marked, f"(?: [^ {MARK}]++){{1,{STRETCH}}}+", f"$0{MARK}")
    runs = F.filter(F.split(marked, MARK), lambda run: F.length(run) > 1)
    # A run begins with a space.
    return F.sort_array(F.array_distinct(F.transform(runs, lambda run: F.hash(F.substring_index(run, " ", chain + 1)))))


def fingerprint(spot_hashes: Column) -> Column:
    """The spots as one string, eight hexadecimal digits each."""
    return F.array_join(
        F.transform(spot_hashes, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""
    )


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of spots; zero, without comparing them, if it must be below ``least``.

    Two empty sets are alike.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (
        F.when(large == 0, 1.0)
        .when((small == 0) | (small < least * large), 0.0)
        .otherwise(common / (F.size(a) + F.size(b) - common))
    )


def _traits(spot_hashes: Column) -> Column:
    """Size of a set of spots and, for each of 128 slots, whether an odd number of spots fall there."""

    def odd(half: int) -> Column:
        mine = F.filter(spot_hashes, lambda h: F.shiftright(h, 6).bitwiseAND(F.lit(1)) == half)
        one = F.lit(1).cast("long")
        flip = lambda bits, h: bits.bitwiseXOR(F.call_function("shiftleft", one, h.bitwiseAND(F.lit(63))))
        return F.aggregate(mine, F.lit(0).cast("long"), flip)

    return F.struct(F.size(spot_hashes).alias("n"), odd(0).alias("low"), odd(1).alias("high"))


def _may_be_alike(a: str, b: str, least: float) -> Column:
    """False only if two sets with these traits have a likeness below ``least``.

    A slot that is odd for one set only holds a spot that the other set lacks.
    """
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum(F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in ("low", "high"))
    return (F.least(n, m) >= least * F.greatest(n, m)) & (apart <= (1 - least) / (1 + least) * (n + m) + 1e-9)


def _rare_first(sets: DataFrame, buckets: int = 1 << 16) -> Callable[[Column], Column]:
    """A function of a spot that gives its place in one order of all spots, rare ones first.

    How often spots occur is counted per bucket of spots, so the order fits in one array of
    ``buckets`` numbers, whatever the size of the corpus.
    """
    bucket = lambda spot: F.pmod(spot, F.lit(buckets))
    found = (
        sets.select(F.explode("own").alias("spot"))
        .groupBy(bucket(F.col("spot")).alias("bucket"))
        .agg(F.least(F.count(F.lit(1)), F.lit(1 << 30)).alias("uses"))
        .collect()
    )
    uses = dict(map(tuple, found))
    order = _constant([uses.get(b, 0) for b in range(buckets)])
    return lambda spot: F.shiftleft(F.get(order, bucket(spot)), 32) + spot


def _shares(sets: DataFrame, least: float, place: Callable[[Column], Column]) -> DataFrame:
    """``(share, set_id)``: sets of likeness ``least`` or more have a share in common.

    Sets are partitioned by size. A set also joins the class above if sets large enough to stand there
    can be like it. With all spots in one order, alike sets also have a spot in common among the first
    ``n - ceil(least * n) + 1`` of their ``n``. Any order would do; ``place`` puts rare spots first, to
    keep shares small.
    """
    n = F.size("own")
    leading = F.slice(F.sort_array(F.transform("own", place)), F.lit(1), (n - F.ceil(n * least - 1e-9) + 1).cast("int"))
    size_class = lambda size: F.floor(F.log(size) / (-3 * math.log(least)) + 1e-9)
    classes = F.array_distinct(F.array(size_class(n), size_class(n / least)))
    return (
        sets.where(n > 0)
        .select("set_id", classes.alias("classes"), F.explode(leading).alias("spot"))
        .select(F.explode(F.transform("classes", lambda c: F.xxhash64(c, "spot"))).alias("share"), "set_id")
    )


def _by_differences(crowd: DataFrame, least: float, place: Callable[[Column], Column]) -> DataFrame:
    """``(share, set_id, head, asks, answers)`` for shares of many sets, such as copies of one text with edits.

    ``crowd`` has ``share``, its number of sets ``n``, ``set_id`` and ``own``. A set differs from the
    spots that most sets of its share hold by some it adds and some it lacks. Sets a and b are alike if
    at most ``gap * (|a| + |b|)`` spots are in only one of them. So with ``away`` as the number of
    differences less ``gap`` times the size, alike sets have ``(away(a) + away(b)) / 2`` or more
    differences in common. If that is none, both are alike to the set that is least away, the ``head``.
    Any other alike pair, of which one is not alike to the head, has a difference in common among the
    first ones of both: one of the first's ``asks`` is one of the second's ``answers``.
    """
    gap = (1 - least) / (1 + least)
    usual = crowd.select("share", "n", F.explode("own").alias("spot")).groupBy("share", "n", "spot").count()
    usual = usual.where(2 * F.col("count") > F.col("n")).groupBy("share").agg(F.collect_list("spot").alias("usual"))
    ordered = lambda a, b: F.sort_array(F.transform(F.array_except(a, b), place))
    held = F.coalesce("usual", F.array().cast("array<int>"))
    differing = crowd.join(usual, "share", "left").withColumn("differences", F.concat(ordered("own", held), ordered(held, "own")))
    differing = differing.withColumn("away", F.size("differences") - gap * F.size("own"))
    differing = materialize(differing.select("share", "set_id", "differences", "away"))
    heads = differing.groupBy("share").agg(F.min(F.struct("away", "set_id")).alias("nearest"))
    nearest = F.col("nearest.away")
    # A set that is not alike to the head is further away than the head's ``-away``, by a fraction of a spot at least.
    unlike = F.greatest(nearest, 1e-7 - nearest)

    def first(others_away: Column) -> Column:
        in_common = F.greatest(F.ceil((F.col("away") + others_away) / 2 - 1e-9), F.lit(1))
        some = F.slice("differences", F.lit(1), F.greatest(F.size("differences") - in_common + 1, F.lit(0)).cast("int"))
        return F.transform(some, lambda difference: F.xxhash64("share", difference))

    return differing.join(heads, "share").select(
        "share",
        "set_id",
        F.col("nearest.set_id").alias("head"),
        first(nearest).alias("asks"),
        first(unlike).alias("answers"),
    )


def _constant(numbers: list[int]) -> Column:
    """An array of numbers; one constant of text is cheaper to hand over than many of numbers."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<long>")


def fingerprint_groups(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """``(set_id, component_id)``: the smallest ``doc_id`` reachable over likeness ``least`` or more.

    ``prints`` has ``doc_id``, the spots ``own`` and their hash ``set_id``. Every set of a share is first
    compared with one of them, the share's head. Sets alike to the head are linked through it, however
    many they are; only those that are not go on to be compared with the members of other groups in the
    share, in blocks. In a share of more than ``CROWD`` sets they only meet those that differ from the
    share's usual spots in the same way, so pairs do not grow with the square of the copies of a text.
    So no link between groups is lost, and most near copies cost one comparison each.
    Sizes and a sketch of 128 bits rule out nearly all other pairs before any spots are looked at.
    """
    sets = materialize(prints.groupBy("set_id").agg(F.any_value("own").alias("own"), F.min("doc_id").alias("first")))
    traits = sets.select("set_id", _traits(F.col("own")).alias("traits"))
    place = _rare_first(sets)
    shares = _shares(sets, least, place)
    heads = shares.groupBy("share").agg(F.min("set_id").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    heads = materialize(heads)
    crowd = shares.join(heads.where(F.col("n") > CROWD).drop("head"), "share").join(sets.drop("first"), "set_id")
    crowd = _by_differences(materialize(crowd), least, place)
    whole = F.array("share")
    members = shares.join(heads.where(F.col("n") <= CROWD), "share")
    members = members.select("share", "set_id", "head", whole.alias("asks"), whole.alias("answers")).unionByName(crowd)
    members = materialize(members.where("set_id != head").join(traits, "set_id"))

    def links(pairs: DataFrame) -> DataFrame:
        """The distinct ``(src, dst)`` that are alike."""
        left = sets.select(F.col("set_id").alias("src"), F.col("own").alias("a"))
        right = sets.select(F.col("set_id").alias("dst"), F.col("own").alias("b"))
        near = likeness(F.col("a"), F.col("b"), least) >= least
        return pairs.distinct().join(left, "src").join(right, "dst").where(near).select("src", "dst")

    of_heads = traits.select(F.col("set_id").alias("head"), F.col("traits").alias("of_head"))
    to_head = members.select("set_id", "head", "traits").distinct().join(of_heads, "head")
    to_head = to_head.where(_may_be_alike("traits", "of_head", least))
    with_head = materialize(links(to_head.select(F.col("set_id").alias("src"), F.col("head").alias("dst"))))
    linked = with_head.select(F.col("src").alias("set_id"), F.col("dst").alias("head"))
    nodes = sets.select(F.col("set_id").alias("node"))
    so_far = materialize(connected_components(nodes, with_head))
    placed = members.join(so_far.select(F.col("node").alias("set_id"), "component"), "set_id")
    mixed = placed.groupBy("share").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    placed = materialize(placed.join(mixed.select("share"), "share", "left_semi"))
    outside = placed.join(linked, ["set_id", "head"], "left_anti")
    outside = outside.select(
        F.explode("asks").alias("share"), F.col("set_id").alias("src"), F.col("traits").alias("of_src"), F.col("component").alias("of")
    )
    answering = placed.select(F.explode("answers").alias("share"), F.col("set_id").alias("dst"), "traits", "component")
    rest = grid_join(outside, answering, "share")
    rest = rest.where((F.col("of") != F.col("component")) & _may_be_alike("of_src", "traits", least))
    others = links(rest.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")))

    joined = so_far.select(F.col("node").alias("src"), F.col("component").alias("dst"))
    found = connected_components(nodes, joined.unionByName(others))
    named = sets.join(found, F.col("set_id") == F.col("node")).select("set_id", "component", "first")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return materialize(named.join(smallest, "component").select("set_id", "component_id"))


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``(doc_id, component_id, kept)``: documents linked by fingerprints of likeness ``least`` or more.

    ``component_id`` is the smallest id reachable over links and ``kept`` marks its rows. Null texts
    count as empty, and texts without spots are alike. Rows without an id take the component of the
    documents they are linked with, or else a null one. ``least`` lies between 0 and 1, both excluded.
    An empty table gives an empty result.
    """
    prints = docs.select(F.col("doc_id").cast("long"), spots(F.col("text"), common_words(docs)).alias("own"))
    prints = materialize(prints.withColumn("set_id", F.xxhash64("own")))
    return prints.join(fingerprint_groups(prints, least), "set_id").select(
        "doc_id", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def beside_next_document(docs: DataFrame, columns: dict[str, Column], chars_per_group: int = 8_000_000) -> DataFrame:
    """``doc_id``, ``text`` and ``columns`` of every document, and as ``next_*`` those of the next one.

    Next is by descending id, and the last document is followed by the first. Ranges of ids form groups of
    similar size. The first document of a group is copied to the end of the group before, so every text
    travels once and no task sorts the whole table. Null ids come last; rows that share an id follow
    each other in order of their texts' hashes.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("order", F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long")))
    size, last = rows.agg(F.sum(F.length("text")), F.max("order")).first()
    # Groups grow beyond 65,536 of them; a group is sorted on disk if need be.
    groups = min(max(1, -(-(size or 0) // chars_per_group)), 1 << 16)
    cuts = rows.agg(F.percentile_approx("order", [i / groups for i in range(1, groups)] or [0.5], 10 * groups)).first()[0]
    # Every group ends with an id that a document has: its first one, seen from the highest id down.
    cuts = sorted({*(cuts or []), last or 0} if groups > 1 else {last or 0})
    ends = _constant(cuts)
    halvings = F.array(*(F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))))
    group = F.aggregate(
        halvings, F.lit(0), lambda at, step: F.when(F.get(ends, at + step - 1) < F.col("order"), at + step).otherwise(at)
    )
    before = F.when(F.col("order") == F.get(ends, F.col("group")), F.pmod(F.col("group") + 1, F.lit(len(cuts))))
    place = lambda number, copy: F.struct(number.alias("group"), F.lit(copy).alias("copy"))
    placed = rows.withColumn("group", group).select(
        "doc_id",
        "text",
        "order",
        F.explode(F.array_compact(F.array(place(F.col("group"), 0), F.when(before.isNotNull(), place(before, 1))))).alias("place"),
    )
    # Dealt out before the columns are computed, so that only texts travel.
    placed = placed.select("doc_id", "text", "order", "place.*").repartition("group").withColumns(columns)
    line = Window.partitionBy("group").orderBy("copy", F.desc("order"), F.xxhash64("text"))
    following = {f"next_{name}": F.lead(name).over(line) for name in ("text", *columns)}
    return placed.withColumns(following).where("copy = 0").drop("order", "group", "copy")


def compare_with_edited(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Fingerprint of every text and of an edited version, with their likeness.

    The edit replaces the second half of the text by the beginning of the next document, to show how
    much of a fingerprint survives. ``near_next`` compares with the next document itself, and
    ``component_id`` is the smallest id reachable over fingerprints of likeness ``least`` or more.
    A null text counts as empty. An empty table gives an empty result.
    """
    anchors = common_words(docs)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    texts = beside_next_document(docs, {"own": spots(F.col("text"), anchors)})
    texts = texts.withColumn("n_chars", F.length("text").cast("long"))
    texts = texts.withColumn(
        "edited",
        F.concat(
            F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - half),
            F.substring(F.col("next_text"), F.lit(1), half),
        ),
    )
    sets = texts.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "own",
        spots(F.col("edited"), anchors).alias("after"),
        "next_own",
    )
    sets = materialize(
        sets.select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "own",
            "after",
            likeness(F.col("own"), F.col("after")).alias("near_edited"),
            likeness(F.col("own"), F.col("next_own")).alias("near_next"),
            F.xxhash64("own").alias("set_id"),
        )
    )
    groups = fingerprint_groups(sets.select("doc_id", "own", "set_id"), least)
    return sets.join(groups, "set_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("after")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
        "component_id",
    )

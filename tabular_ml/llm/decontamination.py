"""Find benchmark items in documents, also when their numbers, names or units were exchanged.

Both sides are turned into templates: numbers and units, and in a second template names, become typed
placeholders, and the rest is folded to bare lower-case words.  Windows of template words are matched by a hash join.
Matched windows near each other make up a copy, also if words were added or left out between them.
Its exchanged values must be consistent: one value of the item stands for one value of the document
throughout.  All steps are column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_ml.llm.components import stored

WINDOW_WORDS = 8

# Units that are replaced after a number.
UNITS = ["mm", "cm", "m", "km", "in", "ft", "mi", "mg", "g", "kg", "lb", "ml", "l", "s", "ms", "min", "h", "hours",
         "minutes", "seconds", "days", "weeks", "years", "meters", "miles", "grams", "liters", "dollars", "euros",
         "percent", "degrees"]

NUMBER, UNIT, NAME = "0", "0u", "0n"


# White space with all words behind it that have neither letters nor digits.
_GAP = r"[\s\p{Z}]++(?:[^\s\p{Z}\p{L}\p{N}]++(?:[\s\p{Z}]++|$))*+"


def _spaced(text: Column) -> Column:
    """The text with one space between words, without words of punctuation only."""
    return F.trim(F.regexp_replace(F.concat(F.lit(" "), text), _GAP, " "))


def templates(text: Column) -> Column:
    """Words of a text with typed placeholders, as ``plain`` and ``named``; each has as many as ``raw_words``.

    ``plain`` keeps names and ignores case.  In ``named`` each capitalised word is a name, as the first
    word of a sentence may be one.
    """
    text = F.concat(F.lit(" "), F.regexp_replace(_spaced(text), r"[^ \p{L}\p{N}]++", ""))
    text = F.regexp_replace(text, r" [^ \p{L}]++(?= |$)", f" {NUMBER}")
    text = F.regexp_replace(text, rf" {NUMBER} (?:{'|'.join(UNITS)})(?= |$)", f" {NUMBER} {UNIT}")
    named = F.regexp_replace(text, r" \p{Lu}[^ ]*+", f" {NAME}")
    words = lambda t: F.split(F.lower(F.substring(t, 2, 1 << 30)), " ")
    return F.struct(words(text).alias("plain"), words(named).alias("named"))


def raw_words(text: Column) -> Column:
    return F.split(_spaced(text), " ")


def _windows(texts: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Hashes of all windows of ``size`` words, with ``keys``, ``at`` and whether names are placeholders (``named``)."""
    def hashes(words: str) -> Column:
        return F.transform(words, lambda _, i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))

    word_hashes = lambda words: F.transform(words, lambda w: F.xxhash64(w))
    return (texts.select(*keys, templates(F.col("text")).alias("words"))
            .select(*keys, word_hashes("words.plain").alias("plain"), word_hashes("words.named").alias("named"))
            .select(*keys, F.size("plain").alias("n"), hashes("plain").alias("plain"), hashes("named").alias("named"))
            # Exploding a bare column would make Spark compute it once more to leave out empty ones.
            .select(*keys, "n", F.posexplode(F.concat("plain", "named")).alias("at", "window"))
            .select(*keys, (F.col("at") % F.col("n")).alias("at"), (F.col("at") >= F.col("n")).alias("named"), "window", "n")
            .where(F.col("at") <= F.col("n") - size).drop("n"))


def _telling(words: Column, size: int) -> Column:
    """For each window of ``size`` words, whether at least half of them are no placeholders."""
    ordinary = lambda i: F.filter(F.slice(words, i, size), lambda w: ~w.isin(NUMBER, UNIT, NAME))
    return F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: 2 * F.size(ordinary(i)) >= size)


def _literal_copies(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Documents that hold ``items`` word for word, with equal numbers and signs.

    Items are searched by windows of ``window`` words, shorter ones as a whole; all must follow each other.
    """
    marks = r"""\p{Pe}\p{Pf}"'.,;:!?…"""
    outer = rf"""(?<![^\s\p{{Z}}])[\p{{Ps}}\p{{Pi}}"'¿¡]++|(?<![{marks}])[{marks}]++(?![^\s\p{{Z}}])"""
    words = F.split(F.trim(F.regexp_replace(F.regexp_replace(F.lower("text"), outer, " "), r"[\s\p{Z}]++", " ")), " ")

    def passages(size: Column | int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice("words", i, size)).alias("passage")))

    size = F.least(F.size("words"), F.lit(window))
    wanted = (items.select("item_id", "item", words.alias("words")).where("words[0] != ''")
              .select("item_id", "item", size.alias("size"), F.explode(passages(size)).alias("found"),
                      (F.size("words") - size + 1).alias("n"))
              .select("item_id", "item", "n", "size", F.col("found.at").alias("item_at"), "found.passage"))
    sizes = sorted(r["size"] for r in wanted.select("size").distinct().collect())  # at most ``window``
    found = (docs.where(F.lit(bool(sizes))).select("doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words"))
             .select("doc_id", "text_hash", F.explode(F.concat(*map(passages, sizes or [1]))).alias("found"))
             .select("doc_id", "text_hash", "found.*"))
    return (found.join(wanted, "passage")
            .groupBy("doc_id", "text_hash", "item_id", "item", "n", (F.col("at") - F.col("item_at")).alias("shift"))
            .agg(F.count_distinct("item_at").alias("hits")).where("hits = n")
            .select("doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(True).alias("exact")))


def _one_to_one(values: Column) -> Column:
    """Whether no value of either side stands for two of the other; ``values`` are distinct pairs."""
    return ((F.size(F.array_distinct(values["ours"])) == F.size(values))
            & (F.size(F.array_distinct(values["theirs"])) == F.size(values)))


def _runs(pairs: DataFrame, window: int) -> DataFrame:
    """For each shift between item and document, the item's windows found there and their values.

    ``pairs`` has the words of both sides and ``shifts``.  Shifts whose values contradict each other
    are left out.  The first word of a sentence may be no name: if it contradicts the others, it only
    counts as a changed word.
    """
    bare = lambda w: F.lower(F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    at_shift = pairs.withColumn("shift", F.explode("shifts")).drop("shifts")

    def side_by_side(p: Column) -> Column:
        q = p + F.col("shift")
        plain, named = F.get("item_words.plain", p), F.get("item_words.named", p)
        same_plain = F.coalesce(plain == F.get("doc_words.plain", q), F.lit(False))
        same_named = F.coalesce(named == F.get("doc_words.named", q), F.lit(False))
        opens = (named == NAME) & ~F.coalesce(F.get("item_raw", p - 1).rlike(r"[\p{L}\p{N},;]$"), F.lit(False))
        return F.struct(p.alias("at"), named.isin(NUMBER, UNIT, NAME).alias("slot"), opens.alias("opens"),
                        same_plain.alias("same_plain"), same_named.alias("same_named"),
                        bare(F.get("item_raw", p)).alias("ours"), bare(F.get("doc_raw", q)).alias("theirs"))

    def whole() -> Column:
        """Starts of the telling windows whose words all agree in one of the templates."""
        agrees = lambda w, kind: (F.get(F.col("telling")[kind], w)
                                  & F.forall(F.slice("words", w + 1, window), lambda x: x[f"same_{kind}"]))
        return F.filter(F.sequence(F.lit(0), F.size("words") - window), lambda w: agrees(w, "plain") | agrees(w, "named"))

    def values(chosen) -> Column:
        slots = F.filter("words", lambda x: x["slot"] & chosen(x)
                         & F.exists("windows", lambda w: x["at"].between(w, w + window - 1)))
        return F.array_distinct(F.transform(slots, lambda x: F.struct(x["ours"].alias("ours"), x["theirs"].alias("theirs"))))

    def contradicts(x: Column) -> Column:
        return F.exists("values", lambda v: (v["ours"] == x["ours"]) != (v["theirs"] == x["theirs"]))

    agreeing = F.transform("words", lambda x: x.withField("same_named", x["same_named"] & ~(x["opens"] & contradicts(x))))
    return (at_shift.withColumn("words", F.transform(F.sequence(F.lit(0), F.size("item_raw") - 1), side_by_side))
            .withColumn("windows", whole()).where(F.size("windows") > 0)
            .withColumn("values", values(lambda x: ~x["opens"])).where(_one_to_one(F.col("values")))
            .withColumn("words", agreeing).withColumn("windows", whole()).where(F.size("windows") > 0)
            .withColumn("exact", F.forall(values(lambda x: F.lit(True)), lambda v: v["ours"] == v["theirs"]))
            .select("doc_id", "item_id", "text_hash", "shift", F.size("words").alias("n"), "n_telling", "windows", "values", "exact"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                           least_share: float = 0.5) -> DataFrame:
    """Pairs of documents and benchmark items that they contain.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.  Returns
    doc_id, item_id, share (of the item's telling windows found near each other in the document) and exact
    (false if values were exchanged).  A window is telling if at least half of its words are no placeholders, so
    lists of numbers or names are no copies of each other.  Words may be missing or added between the
    windows, up to half the item's length.  Items shorter than ``window`` words, and those of which
    fewer than half the windows are telling, are only found word for word.  Rows with a null id or text
    match nothing; repeated rows count once.
    """
    items = (benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
             .withColumn("item", F.xxhash64("item_id", "text")).withColumn("item_words", templates(F.col("text")))
             .withColumn("telling", F.when(F.size("item_words.plain") >= window, F.struct(
                 *(_telling(F.col(f"item_words.{kind}"), window).alias(kind) for kind in ("plain", "named")))))
             .withColumn("n_telling", F.coalesce(F.size(F.filter("telling.plain", lambda x: x)), F.lit(0))))
    items = stored(items, "benchmark_items")
    by_template = F.coalesce((F.col("n_telling") > 0) & (2 * F.col("n_telling") >= F.size("telling.plain")), F.lit(False))
    wanted = (_windows(items.where(by_template), ["item", "telling", "n_telling"], window)
              .where(F.when(F.col("named"), F.get("telling.named", "at")).otherwise(F.get("telling.plain", "at")))
              .select("item", "n_telling", F.col("at").alias("item_at"), "window").distinct())
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    likely = (_windows(docs, ["doc_id"], window).join(wanted, "window").groupBy("doc_id", "item", "n_telling")
              .agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"), F.count_distinct("item_at").alias("hits"))
              .where(F.col("hits") >= least_share * F.col("n_telling")).select("doc_id", "item", "shifts"))

    # A written table has a known size, so few pairs are broadcast and the texts stay where they are.
    pairs = (stored(likely, "benchmark_pairs")
             .join(items.select("item_id", "item", "item_words", "telling", "n_telling", raw_words(F.col("text")).alias("item_raw")), "item")
             .join(docs.select("doc_id", F.col("text").alias("doc_text")), "doc_id")
             .select("doc_id", "item_id", "shifts", "item_words", "item_raw", "telling", "n_telling",
                     F.xxhash64("item", "doc_text").alias("text_hash"),
                     templates(F.col("doc_text")).alias("doc_words"), raw_words(F.col("doc_text")).alias("doc_raw")))
    # Every run takes in those around it, longest first, whose values agree with what it has.
    near = (Window.partitionBy("doc_id", "item_id", "text_hash").orderBy(2 * F.col("shift") / F.col("n"))
            .rangeBetween(-1, 1))
    around = F.collect_list(F.struct((-F.size("windows")).alias("order"), "shift", "windows", "values", "exact")).over(near)

    def take_in(run: Column, other: Column) -> Column:
        values = F.array_union(run["values"], other["values"])
        both = F.struct(F.array_union(run["windows"], other["windows"]).alias("windows"), values.alias("values"),
                        (run["exact"] & other["exact"]).alias("exact"))
        return F.when(_one_to_one(values), both).otherwise(run)

    copies = (_runs(pairs, window).withColumn("around", F.array_sort(around))
              .withColumn("copy", F.aggregate("around", F.struct("windows", "values", "exact"), take_in))
              .select("doc_id", "item_id", (F.size("copy.windows") / F.col("n_telling")).alias("share"),
                      "copy.exact")
              .where(F.col("share") >= least_share))
    return (copies.unionByName(_literal_copies(docs, items.where(~by_template), window))
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max("exact").alias("exact")))

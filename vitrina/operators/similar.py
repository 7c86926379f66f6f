"""Groups of texts that say nearly the same, found exactly and without comparing
all pairs.

A text is its set of phrases (runs of a few words). Texts with one phrase set are
one class, however many there are. Classes can only be similar enough if they
share a phrase among their rarest ones (prefix filter), so only those are joined.
Each such phrase first links its classes to one of them; phrases whose classes are
all connected by then have nothing more to add, and only the rest is compared
pair by pair. Every link is confirmed on the whole sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE
from ..session import new_run_folder, write_table

# Words in a phrase, and the share of common phrases from which texts are similar.
PHRASE_WORDS = 5
SHARE = (4, 5)


def words(text: Column | str) -> Column:
    """The words of a text, lower-cased; Unicode white space separates them."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.translate(F.lower(text), WHITESPACE, " " * len(WHITESPACE)), " +"), lambda w: w != "")


def phrases(found: Column, length: int = PHRASE_WORDS) -> Column:
    """The distinct phrases of a list of at least ``length`` words, as sorted hashes."""
    return F.array_sort(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(found) - (length - 1)), lambda i: F.xxhash64(F.slice(found, i, length)))))


def connected(links: DataFrame, folder: str) -> DataFrame:
    """(node, root): the smallest node that each node of the links (a, b) is
    connected to. Rounds of taking the least label around, then that label's own
    label; each is written to ``folder``, so that a lost executor repeats one."""
    spark = links.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, f"{folder}/{name}"))

    both = kept(links.select("a", "b").union(links.select("b", "a")).distinct(), "both")
    labels = kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "labels-0")
    step = 0
    while True:
        step += 1
        around = both.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        nearer = labels.join(around, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        onward = labels.select(F.col("node").alias("via"), F.col("root").alias("far"))
        new = kept(nearer.join(onward, "via").select("node", "old", F.least("via", "far").alias("root")), f"labels-{step}")
        if new.where("root < old").isEmpty():
            return new.select("node", "root")
        labels = new.select("node", "root")


def _similar(pairs: DataFrame, classes: DataFrame, share: tuple[int, int]) -> DataFrame:
    """The pairs (a, b) of classes whose whole sets are similar enough."""
    sets = classes.select("class", "phrases")
    both = (pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(common * share[1] >= (F.size("of_a") + F.size("of_b") - common) * share[0]).select("a", "b")


def rare_phrases(classes: DataFrame, share: tuple[int, int]) -> DataFrame:
    """(class, size, phrase): each class's rarest phrases, enough of them that
    similar classes have one in common. Phrases of one class only are left out
    after they are counted."""
    each = classes.select("class", F.size("phrases").alias("size"), F.explode("phrases").alias("phrase"))
    common = each.groupBy("phrase").agg(F.count(F.lit(1)).alias("n_classes")).where("n_classes > 1")
    shared = each.join(common, "phrase")
    own = Window.partitionBy("class")
    placed = shared.withColumns({"place": F.row_number().over(own.orderBy("n_classes", "phrase")), "n_shared": F.count(F.lit(1)).over(own)})
    least_common = F.ceil(F.col("size") * share[0] / share[1])
    return placed.where(F.col("size") - F.col("n_shared") + F.col("place") <= F.col("size") - least_common + 1).select("class", "size", "phrase")


def similar_groups(texts: DataFrame, key: str, text: str, phrase_words: int = PHRASE_WORDS,
                   share: tuple[int, int] = SHARE) -> DataFrame:
    """``key`` and ``group`` (a digest) of every text that has a similar one,
    directly or through others. Texts with fewer words than a phrase, and null
    ones, are similar to none. Keys must be unique."""
    spark = texts.sparkSession
    folder = new_run_folder(spark, "similar")

    def kept(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, f"{folder}/{name}"))

    told = texts.select(key, words(text).alias("words")).where(F.size("words") >= phrase_words)
    members = kept(told.select(key, phrases(F.col("words"), phrase_words).alias("phrases"))
                   .withColumn("class", F.md5(F.concat_ws(",", F.col("phrases").cast("array<string>")))), "members")
    classes = kept(members.groupBy("class").agg(F.first("phrases").alias("phrases"), F.count(F.lit(1)).alias("n_texts")), "classes")
    rare = kept(rare_phrases(classes, share), "rare")

    centre = rare.groupBy("phrase").agg(F.min("class").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    stars = rare.join(centre, "phrase").select("a", F.col("class").alias("b")).where("a <> b").distinct()
    links = kept(_similar(stars, classes, share), "links-1")
    roots = connected(links, f"{folder}/first")

    rooted = rare.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    open_phrases = rooted.groupBy("phrase").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("phrase")
    rest = rooted.join(open_phrases, "phrase")
    other = rest.select("phrase", F.col("class").alias("b"), F.col("size").alias("size_b"), F.col("root").alias("root_b"))
    near_size = (F.col("size") * share[1] >= F.col("size_b") * share[0]) & (F.col("size_b") * share[1] >= F.col("size") * share[0])
    pairs = rest.join(other, "phrase").where((F.col("root") < F.col("root_b")) & near_size).select(F.col("class").alias("a"), "b").distinct()
    more = kept(_similar(pairs, classes, share), "links-2")
    if not more.isEmpty():
        roots = connected(links.union(more), f"{folder}/second")

    grouped = classes.select("class", "n_texts").join(roots.withColumnRenamed("node", "class"), "class", "left").where("root IS NOT NULL OR n_texts > 1")
    return members.select(key, "class").join(grouped, "class").select(key, F.coalesce("root", "class").alias("group"))

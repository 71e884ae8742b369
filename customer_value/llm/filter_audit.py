"""Audit how the quality filters of a corpus interact, for every order of applying them.

Which filter removes a document depends on the order. One pass finds every condition that a
document fails; documents with the same combination of failures then count together, and
all orders are worked out from these few counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from customer_value.llm.words import SPACED_WORD
from customer_value.sources.readers import table_path


def _failures(text: Column) -> dict[str, Column]:
    """Conditions on one text alone, each by the letter of its filter."""
    words = F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(0))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


#: Short texts, repeated words, capitals, markup, and copies of an earlier document.
FILTERS = "ABCDE"


def _bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def later_copies(docs: DataFrame) -> DataFrame:
    """The ``doc_id`` of every row of ``docs`` whose exact text a smaller ``doc_id`` has too.

    Copies are first reduced to the smallest ``doc_id`` of each text. So a text that a large
    part of the rows share meets one row in the join, which can be dealt to many tasks.
    """
    earliest = docs.groupBy("text").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    earliest = earliest.where("first_id < last_id").select(
        F.xxhash64("text").alias("hash"), F.col("text").alias("first_text"), "first_id")
    same = (F.xxhash64("text") == F.col("hash")) & (F.col("text") == F.col("first_text")) & (F.col("first_id") < F.col("doc_id"))
    return docs.join(earliest, same, "left_semi").select("doc_id")


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents for each ``part``, combination of ``failed`` filters, and label.

    ``failed`` has one bit for each letter of ``FILTERS``.
    """
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    own = sum((F.when(fails, _bit(letter)).otherwise(0) for letter, fails in _failures(F.col("text")).items()), F.lit(0))
    none = F.lit(None).cast("string").alias("part")
    found = (docs.select("doc_id", "part", own.alias("failed"), F.lit(0).alias("good"), F.lit(0).alias("toxic"))
             .union(later_copies(docs).select("doc_id", none, F.lit(_bit("E")), F.lit(0), F.lit(0)))
             .union(labels.select("doc_id", none, F.lit(0), F.coalesce((F.col("quality") == 1).cast("int"), F.lit(0)),
                                  F.coalesce((F.col("toxic") == 1).cast("int"), F.lit(0)))))
    each = found.groupBy("doc_id").agg(F.min("part").alias("part"), F.bit_or("failed").alias("failed"),
                                       F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    return each.where("part is not null").groupBy("part", "failed", "good", "toxic").agg(F.count("*").alias("n"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``.
    Null texts count as empty, and null languages as the language ``''``. Rows with the same
    ``doc_id`` (null is one, too) are one document, which fails all that any of them fails and
    belongs to the first of their languages.

    Returns one row for each ``part`` (language), ``filter_order`` and ``step``, with numbers of
    documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing, but removed
    before), ``unique_fails`` (failing this filter alone), ``good_lost`` and ``toxic_lost`` (removed
    here, by label), and ``shapley``: what the filter removes in all orders together.
    """
    steps = [F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(at + 1).alias("step"), F.lit(_bit(letter)).alias("own"),
                      F.lit(sum(map(_bit, order[:at]))).alias("earlier"))
             for order in permutations(FILTERS) for at, letter in enumerate(order)]
    rows = count_failures(docs, labels).select("*", F.inline(F.array(*steps)))
    fails = F.col("failed").bitwiseAND(F.col("own")) > 0
    before = F.col("failed").bitwiseAND(F.col("earlier")) > 0

    def count(of: Column, name: str) -> Column:
        return F.sum(F.when(of, F.col("n")).otherwise(0)).alias(name)

    counts = rows.groupBy("part", "filter_order", "step", "own").agg(
        count(~fails & ~before, "kept"), count(fails & ~before, "removed"), count(fails & before, "redundant"),
        count(F.col("failed") == F.col("own"), "unique_fails"), count(fails & ~before & (F.col("good") == 1), "good_lost"),
        count(fails & ~before & (F.col("toxic") == 1), "toxic_lost"))
    return counts.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect of the five filters on every document, in all 120 orders."""
    return audit_filters(spark.read.parquet(table_path(base_dir, "documents")), spark.read.parquet(table_path(base_dir, "labels")))


#: The same audit as plain SQL, with every order applied to every document.
DOCUMENT_FILTER_AUDIT_SQL = r"""
with docs as (
  select doc_id, coalesce(lang, '') as part, coalesce(text, '') as text from documents
), counted as (
  select *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') as words from docs
), failing as (
  select doc_id, part,
    (case when len(words) < 200 then 'A' else '' end)
    || (case when 100 * len(list_distinct(words)) < 50 * len(words) then 'B' else '' end)
    || (case when 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) then 'C' else '' end)
    || (case when regexp_matches(text, '[#$%&*|]') then 'D' else '' end)
    || (case when doc_id > min(doc_id) over (partition by text) then 'E' else '' end) as failed
  from counted
), letters as (
  select unnest(['A', 'B', 'C', 'D', 'E']) as letter
), orders as (
  select a.letter || b.letter || c.letter || d.letter || e.letter as filter_order
  from letters a, letters b, letters c, letters d, letters e
  where len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), steps as (
  select filter_order, step, filter_order[step] as letter, filter_order[:step - 1] as earlier
  from orders, (select unnest([1, 2, 3, 4, 5]) as step)
), judged as (
  select part, filter_order, step, letter, failed, quality, toxic, contains(failed, letter) as fails,
    len(list_intersect(string_split(failed, ''), string_split(earlier, ''))) > 0 and failed != '' and earlier != '' as gone
  from failing left join labels using (doc_id), steps
), summed as (
  select part, filter_order, step, letter,
    count(*) filter (not fails and not gone) as kept,
    count(*) filter (fails and not gone) as removed,
    count(*) filter (fails and gone) as redundant,
    count(*) filter (failed = letter) as unique_fails,
    count(*) filter (fails and not gone and quality = 1) as good_lost,
    count(*) filter (fails and not gone and toxic = 1) as toxic_lost
  from judged group by all
)
select part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
  cast(sum(removed) over (partition by part, letter) as bigint) as shapley
from summed
"""

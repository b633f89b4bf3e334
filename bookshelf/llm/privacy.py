"""Personal data in texts: direct identifiers, and terms that give them away.

Direct identifiers (mail and network addresses, card and phone numbers) are found by their form.
A word can reveal one without having that form, as a name does that stands in the same texts as
a mail address again and again. How much a term t tells of an identifier e is their pointwise
mutual information, the information content of e less what is left of it once t is known:
``-log2 p(e | t)``. A term that leaves at most ``max_bits`` is generalised like an identifier,
wherever it stands: a name left readable in another text would still lead to the address.
The counts come from the whole corpus, and everything here is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookshelf.llm.stored import rows_with_keys, stored
from bookshelf.session import new_work_dir

TERM = "term"

# Each pattern may start where the last match ended, or where no character stands before that could
# be part of the match: a longer match would have begun there. The possessive groups end where the
# greedy ones would, and long runs cost no more than their length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LETTER = r"[\p{L}\p{M}]"


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        digits = F.translate(value, " -", "")
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(F.translate(value, "+ ().-", "")).between(9, 15)
    return F.lit(True)


def _text_id(text: Column) -> Column:
    """The same for all copies of a text, so that what is found in one holds for all."""
    return F.md5(F.coalesce(text, F.lit(""))).alias("text_id")


def _matches(text: Column, pattern: str | Column, offset: Column) -> Column:
    """Array of (start, end, value) for the matches of a pattern, in code points from ``offset``."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("found"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(pairs, F.struct(offset.cast("int").alias("at"), nothing.alias("found")), add,
                       lambda state: state["found"])


def _identifiers_of(text: Column, kind: str) -> Column:
    valid = F.filter(_matches(text, PATTERNS[kind], F.lit(0)), lambda m: _is_valid(kind, m["value"]))
    named = F.transform(valid, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return F.when(text.rlike(PATTERNS[kind]), named).otherwise(nothing)


def identifiers(text: Column) -> Column:
    """Array of (kind, start, end, value), by kind in the order of ``PATTERNS``, then by start.

    Matches of one kind don't overlap and are taken from the left; one that fails its check is
    dropped and its characters aren't tried again. Positions count code points, the end exclusive.
    """
    return F.concat(*[_identifiers_of(text, kind) for kind in PATTERNS])


def find_identifiers(docs: DataFrame, keep: Column) -> DataFrame:
    """(text_id, kept, spans) stored in the shared work folder: the identifiers in each row's text.

    ``keep`` is the part of each row that is stored with it. A span has its kind, start, end and
    value. A null text counts as empty.
    """
    path = new_work_dir(docs.sparkSession, "identifiers")
    docs.select(_text_id(F.col("text")), keep.alias("kept"), identifiers(F.coalesce("text", F.lit(""))).alias("spans")) \
        .write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _terms(docs: DataFrame) -> DataFrame:
    """(text_id, term): the words of three letters or more in each text, in lower case, without those of addresses."""
    text = F.coalesce("text", F.lit(""))
    text = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], "@")).otherwise(text)
    words = F.regexp_extract_all(F.lower(text), F.lit(_LETTER + "{3,}+"), F.lit(0))
    return docs.select(_text_id(F.col("text")), F.explode(F.array_distinct(words)).alias("term"))


def revealing_terms(found: DataFrame, docs: DataFrame, max_bits: float = 1.0, min_texts: int = 2) -> DataFrame:
    """(term), in lower case: the terms that give an identifier of ``found`` away.

    A term counts if it stands in at least ``min_texts`` different texts with an identifier, at
    any distance, and knowing it leaves at most ``max_bits`` of the identifier's information. Copies
    of one text prove nothing, but all texts of ``docs`` count for how common a term is. If one text
    were enough, every rare word in it would seem to reveal the identifier. Near copies are different
    texts here, so that the rare words they share count too; drop near duplicates first to avoid it.
    """
    most = 2.0 ** max_bits
    holders = found.select("text_id", F.explode(F.array_distinct(F.transform(
        "spans", lambda s: F.xxhash64(s["kind"], s["value"])))).alias("entity")) \
        .groupBy("text_id", "entity").agg(F.count(F.lit(1)).alias("copies"))
    repeated = holders.groupBy("entity").agg(F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("rows")) \
        .where(F.col("texts") >= min_texts).select("entity", "rows")
    holders = stored(holders.join(repeated, "entity"), "repeated-identifiers")
    totals = _terms(docs).groupBy("term").agg(F.count(F.lit(1)).alias("all"))
    near = _terms(docs.withColumn("text_id", _text_id(F.col("text"))).join(holders, "text_id", "left_semi")).distinct()
    # p(e | t) is the share of the term's texts that hold the identifier. Terms too common for any
    # identifier of a text are left out before they are paired with it.
    together = near.join(totals, "term").join(holders, "text_id").where(F.col("all") <= F.col("rows") * most) \
        .groupBy("entity", "term", "all").agg(F.sum("copies").alias("together"), F.count(F.lit(1)).alias("texts"))
    return stored(together.where((F.col("texts") >= min_texts) & (F.col("all") <= F.col("together") * most))
                  .select("term").distinct(), "revealing-terms")


def term_places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(text_id, terms): every place of ``terms`` (term, in lower case) in the texts of ``docs`` that have any.

    A place is a whole run of letters, whatever stands beside it. Texts are searched for the
    spellings they have, and only those with a term are searched. Most others are left out before
    texts are moved.
    """
    texts = docs.select(_text_id(F.col("text")), F.coalesce("text", F.lit("")).alias("text"))
    spellings = F.array_distinct(F.regexp_extract_all("text", F.lit(_LETTER + "++"), F.lit(0)))
    used = stored(texts.select("text_id", F.explode(spellings).alias("word")).withColumn("term", F.lower("word"))
                  .join(terms, "term").groupBy("text_id").agg(F.collect_set("word").alias("words")), "texts-with-terms")
    pattern = F.concat(F.lit(f"(?<!{_LETTER})(?:"), F.array_join("words", "|"), F.lit(f")(?!{_LETTER})"))
    places = F.transform(_matches(F.col("text"), pattern, F.lit(0)), lambda m: F.struct(m["start"], m["end"]))
    some, _ = rows_with_keys(texts, used, "text_id")
    return stored(some.select("text_id", "text").dropDuplicates(["text_id"]).join(used, "text_id")
                  .select("text_id", places.alias("terms")), "term-places")


def all_spans(found: DataFrame, places: DataFrame) -> DataFrame:
    """``found`` with ``all``: its identifiers and then its revealing terms, as (kind, start, end).

    ``places`` is a table from ``term_places``. Terms inside an identifier are part of it.
    """
    base = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                   s["end"].alias("end")))
    alone = F.filter("terms", lambda t: ~F.exists("base", lambda s: (s["start"] <= t["start"]) & (t["end"] <= s["end"])))
    more = F.transform(alone, lambda t: F.struct(F.lit(TERM).alias("kind"), t["start"].alias("start"),
                                                 t["end"].alias("end")))
    some, others = rows_with_keys(found, places, "text_id")
    joined = some.join(places, "text_id", "left").unionByName(others, allowMissingColumns=True)
    return joined.withColumn("base", base).withColumn(
        "all", F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.concat("base", more)))


def generalise(text: Column, spans: Column) -> Column:
    """A text with each span replaced by its kind in brackets; spans that overlap give one replacement."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def add(state: Column, span: Column) -> Column:
        start, end, kind = span["start"], span["end"], span["kind"]
        tag = F.concat(F.lit("["), F.upper(kind), F.lit("]"))
        return F.when(start >= state["at"], F.struct(end.alias("at"), F.concat(
            state["out"], F.substring(text, state["at"] + 1, start - state["at"]), tag).alias("out"))).otherwise(
            F.struct(F.greatest(end, state["at"]).alias("at"), state["out"].alias("out")))

    new = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, new).otherwise(text)


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers and revealing terms generalised in ``text``; other columns stay."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    found = find_identifiers(docs, row)
    spans = all_spans(found, term_places(docs, revealing_terms(found, docs)))
    return spans.select("kept", generalise(F.col("kept.text"), F.col("all")).alias("new")) \
        .select(F.col("kept").withField("text", F.col("new")).alias("kept")).select("kept.*")

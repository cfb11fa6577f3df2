"""Find and sanitise personal data, and terms that give it away, with SQL functions only.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern.  Each
value is a protected entity.  A term that keeps turning up around it may reveal it as well:
corpus co-occurrence tells how many bits of information the term carries about the entity.
Terms that leave too little uncertainty are disclosed entities in other words, so they are
removed, or generalised if they leave a little more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import keep, small

#: Kinds in the order used for spans that start together.  Possessive parts and a start that is
#: the first of its run, or follows a match, find the leftmost matches in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheap test that a text may hold a kind at all.
_HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?![0-9])"
#: Terms looked at: letters first, three characters or more.
TERM = r"[\p{L}][\p{L}\p{N}_-]{2,}"

#: Terms on either side of a mention that count as its context, within so many characters.
NEAR, REACH, CHUNK = 5, 160, 1024
#: A term reveals an entity if both meet in this many texts and different contexts, the term tells at least
#: this many bits about it, and at most so many bits of uncertainty remain.
LEAST_CONTEXTS, LEAST_BITS, REMOVE_BITS, GENERALISE_BITS = 3, 6.0, 0.5, 1.0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _sums(values: Column) -> Column:
    """Sums of a short array's values up to each one."""
    added = F.aggregate(values, F.array(F.lit(0)), lambda out, v: F.concat(out, F.array(F.element_at(out, -1) + v)))
    return F.slice(added, F.lit(2), F.size(values))


_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def add_spans(rows: DataFrame, text_col: str, wanted: dict[str, tuple[int, Column, Column]]) -> DataFrame:
    """Add a column of spans for each name in ``wanted``: kind, whether to look at all, and pattern.

    Spans are the leftmost non-overlapping matches as structs of start, kind, end and value.  The
    text between matches and the matches themselves give their places by running sums, taken in
    runs of 256 so that thousands of matches take linear time.  Each step is a projection of its
    own, for Spark to compute it once.
    """
    text, run = F.coalesce(F.col(text_col), F.lit("")), 256

    def step(make):
        nonlocal rows
        rows = rows.withColumns({key: value for name in wanted for key, value in make(name).items()})

    step(lambda c: {f"_match_{c}": F.when(wanted[c][1], F.regexp_extract_all(text, wanted[c][2], F.lit(0))),
                    f"_gap_{c}": F.when(wanted[c][1], F.split(text, wanted[c][2], -1))})
    step(lambda c: {f"_gap_{c}": F.when(F.size(f"_match_{c}") > 0, F.zip_with(
        F.slice(f"_gap_{c}", F.lit(1), F.size(f"_match_{c}")), f"_match_{c}", lambda gap, match: F.length(gap) + F.length(match)))})
    step(lambda c: {f"_gap_{c}": F.transform(F.sequence(F.lit(1), F.size(f"_gap_{c}"), F.lit(run)),
                                             lambda i: _sums(F.slice(f"_gap_{c}", i, F.lit(run))))})
    step(lambda c: {f"_base_{c}": F.concat(F.array(F.lit(0)), _sums(F.transform(f"_gap_{c}", lambda part: F.element_at(part, -1))))})
    step(lambda c: {f"_gap_{c}": F.flatten(F.zip_with(f"_gap_{c}", F.slice(f"_base_{c}", F.lit(1), F.size(f"_gap_{c}")),
                                                      lambda part, base: F.transform(part, lambda v: v + base)))})
    step(lambda c: {c: F.coalesce(F.zip_with(f"_gap_{c}", f"_match_{c}", lambda end, match: F.struct(
        (end - F.length(match)).alias("start"), F.lit(wanted[c][0]).alias("kind"), end.alias("end"), match.alias("value"))), F.array()).cast(_SPANS)})
    return rows.drop(*[f"_{part}_{c}" for part in ("match", "gap", "base") for c in wanted])


def add_personal_data(rows: DataFrame, text_col: str) -> DataFrame:
    """Add ``base``, the valid spans of all kinds in order; null texts have none."""
    def valid(kind: str) -> Column:
        return F.filter(kind_columns[kind], lambda span: _valid(kind, span["value"]))

    kind_columns = {kind: f"_{kind}" for kind in PATTERNS}
    rows = add_spans(rows, text_col, {kind_columns[kind]: (place, F.coalesce(F.col(text_col).rlike(_HINTS[kind]), F.lit(False)), F.lit(pattern))
                                      for place, (kind, pattern) in enumerate(PATTERNS.items())})
    return rows.withColumn("base", F.array_sort(F.concat(*map(valid, PATTERNS)))).drop(*kind_columns.values())


def _entity(span: Column) -> Column:
    """The same number for differently written forms of one value."""
    return F.xxhash64(F.when(span["kind"] > 1, F.regexp_replace(span["value"], "[^0-9]", "")).otherwise(F.lower(span["value"])))


def _context(chunks: Column, span: Column) -> Column:
    """The terms next to a mention, in lower case.

    ``chunks`` is the text in pieces of CHUNK characters, so that many mentions in a long text stay cheap.
    """
    def piece(i: Column) -> Column:
        return F.coalesce(F.get(chunks, i.cast("int")), F.lit(""))

    def terms(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))

    first, last = F.floor(span["start"] / CHUNK), F.floor(span["end"] / CHUNK)
    before = F.concat(piece(first - 1), F.substring(piece(first), F.lit(1), span["start"] - first * CHUNK))
    left = terms(F.right(before, F.lit(REACH)))
    right = terms(F.substring(F.concat(piece(last), piece(last + 1)), (span["end"] - last * CHUNK + 1).cast("int"), F.lit(REACH)))
    return F.concat(F.slice(left, F.greatest(F.size(left) - NEAR + 1, F.lit(1)), F.lit(NEAR)), F.slice(right, 1, NEAR))


def _terms() -> Column:
    """A row for each different term of ``text``."""
    return F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0))))


def revealing_terms(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Columns ``entity``, ``term`` and ``action`` (remove or generalise) for terms that give an entity away.

    ``texts`` has id and text, ``mentions`` has row (a number for each text), entity and context.
    All texts count towards how much a term tells, copies too.  Contexts that are equal count once
    as evidence, so copies of a text don't add any.
    """
    mentions = mentions.withColumn("context_key", F.xxhash64("context"))
    counts = F.count_distinct("row"), F.count_distinct("context_key").alias("contexts")
    known = small(keep(mentions.groupBy("entity").agg(counts[0].alias("entity_texts"), counts[1])
                       .where(F.least("entity_texts", "contexts") >= LEAST_CONTEXTS).drop("contexts")))
    near = (mentions.join(known, "entity").select("entity", "entity_texts", "row", "context_key", F.explode(F.array_distinct("context")).alias("term"))
            .groupBy("entity", "entity_texts", "term").agg(counts[0].alias("together"), counts[1])
            .where(F.least("together", "contexts") >= LEAST_CONTEXTS))
    terms = (texts.select(_terms().alias("term"))
             .groupBy(F.xxhash64("term").alias("term_key")).agg(F.count("*").alias("term_texts")))
    total = F.lit(float(max(1, texts.count())))
    told = F.log2(F.col("together") * total / (F.col("entity_texts") * F.col("term_texts")))
    left = F.log2(total / F.col("entity_texts")) - told  # entropy of the entity given the term
    return (near.withColumn("term_key", F.xxhash64("term")).join(terms, "term_key")
            .where((told >= LEAST_BITS) & (left <= GENERALISE_BITS))
            .select("entity", "term", F.when(left <= REMOVE_BITS, "remove").otherwise("generalise").alias("action")))


def text_disclosures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per id the revealing terms in its text, as arrays ``_remove`` and ``_generalise``, whether or not the entity is there too."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    mentions = (add_personal_data(texts, "text")
                .withColumn("chunks", F.when(F.size("base") > 0, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))))
                .select(F.monotonically_increasing_id().alias("row"), F.transform("base", lambda s: F.struct(_entity(s).alias("entity"), _context(F.col("chunks"), s).alias("context"))).alias("m")))
    # written before it is unfolded: a filter on the spans would otherwise be computed anew below each step
    mentions = keep(keep(mentions).select("row", F.explode("m").alias("m")).select("row", "m.entity", "m.context"))
    revealing = small(keep(revealing_terms(texts, mentions).groupBy("term").agg(F.max("action").alias("action"))))
    by_text = texts.select("id", _terms().alias("term")).join(revealing, "term").select("id", "term", "action").distinct()
    return (by_text.groupBy(F.col("id").alias("_id"))
            .agg(*[F.array_sort(F.collect_list(F.when(F.col("action") == c, F.col("term")))).alias(f"_{c}") for c in ("remove", "generalise")]))


def _with_revealing_terms(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, text, all columns as ``row``, where no name of theirs can clash, and each text's revealing terms."""
    revealed = small(keep(text_disclosures(docs, id_col, text_col)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*docs.columns).alias("row"))
    return rows.join(revealed, F.col("id").eqNullSafe(F.col("_id")), "left")


def find_disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``base`` (spans by pattern) and ``terms`` (spans of revealing terms).

    Spans are structs of start, kind, end and value, with kinds numbered as in ``PATTERNS`` and
    4 or 5 for terms to remove or generalise; ends are exclusive and count code points.  Null and
    empty texts have none.  Rows that repeat an id share their revealing terms.
    """
    found = add_personal_data(_with_revealing_terms(docs, id_col, text_col).drop("row"), "text")
    found = add_spans(found, "text", {f"_{c}_spans": (kind, F.coalesce(F.size(f"_{c}") > 0, F.lit(False)), _term_pattern(F.col(f"_{c}")))
                                      for kind, c in ((4, "remove"), (5, "generalise"))})
    return found.select(F.col("id").alias(id_col), "base", F.array_sort(F.concat("_remove_spans", "_generalise_spans")).alias("terms"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as ``[EMAIL]``, and revealing terms taken out.

    Terms to generalise become ``[TERM]``.  All other text stays as it is, and so do nulls and words
    that already stand as placeholders.
    ``length_col`` is brought up to date if there is such a column.
    """
    rows, text = _with_revealing_terms(docs, id_col, text_col), F.col("text")
    for kind, pattern in PATTERNS.items():
        rows = rows.withColumns({"_match": F.when(text.rlike(_HINTS[kind]), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))),
                                 "_gap": F.when(text.rlike(_HINTS[kind]), F.split(text, pattern, -1))})
        rows = rows.withColumn("text", F.when(F.size("_match") > 0, F.array_join(_replaced(kind), "")).otherwise(text))
    for c, word in (("_remove", ""), ("_generalise", "[TERM]")):
        rows = rows.withColumn("text", F.when(F.size(c) > 0, F.regexp_replace(text, _term_pattern(F.col(c)), F.lit(word))).otherwise(text))
    changed = {text_col: text, length_col: F.length(text)}
    return rows.select(*[changed.get(c, F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def _replaced(kind: str) -> Column:
    """The pieces of a text with each valid match replaced."""
    pieces = F.zip_with(F.slice("_gap", F.lit(1), F.size("_match")), "_match",
                        lambda gap, match: F.concat(gap, F.when(_valid(kind, match), F.lit(f"[{kind.upper()}]")).otherwise(match)))
    return F.concat(pieces, F.slice("_gap", -1, 1))


def _term_pattern(terms: Column) -> Column:
    """Matches any of ``terms`` where it stands alone, but not the word of a placeholder."""
    words = "|".join([*PATTERNS, "term"]).upper()
    return F.concat(F.lit(rf"(?iu)(?<![\p{{L}}\p{{N}}_-])(?!(?<=\[)(?-i:{words})\])(?:"), F.array_join(terms, "|"), F.lit(r")(?![\p{L}\p{N}_-])"))

"""Ranked full-text search over tasks, as Spark jobs over a postings table.

Text is cut into tokens (maximal runs of Unicode letters and digits,
lower-cased). Each task gets postings under three weights: A holds the stems
of the non-stop words of title and content, B the literal words of title,
content, list name and folder name, and C the literal words of the tags.
A search joins the query's words to the postings, keeps the tasks that hold
every word, and ranks them by weighted frequency.

Scale: postings are built task by task, without a shuffle. Searches of many requests
answer them in blocks of tasks (``blocks``), which pass on only what a page can show.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskweave.config import DEFAULT, Settings
from taskweave.functions.stem import porter_stem, stem, stem_prefix
from taskweave.operators.blocks import FILTERS, found_tasks, pages
from taskweave.operators.ordered import ordered_scan
from taskweave.operators.reports import link as task_link
from taskweave.operators.skew import salted_join

TOKEN = r"[\p{L}\p{N}]+"
OPEN = "0"
POSTING_SCHEMA = "todo_id string, weight string, lexeme string, frequency int, positions array<int>"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text column; 'default' and NULL give none."""
    return F.when(text.isNull() | (text == "default"), F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0))


def is_stop_word(word: Column, settings: Settings = DEFAULT) -> Column:
    return word.isin(*settings.stop_words)


def stemmed(word: Column, settings: Settings = DEFAULT) -> Column:
    """The stem of a word; NULL for a stop word."""
    return F.when(~is_stop_word(word, settings), stem(word))


def _fields(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("todo_id").isNotNull()).select(
        "todo_id", tokens(F.col("todo_title")).alias("_t"), tokens(F.col("todo_content")).alias("_c"),
        tokens(F.col("list_name")).alias("_l"), tokens(F.col("folder_name")).alias("_f"),
        tokens(F.col("todo_tags")).alias("_g"))


def search_vocabulary(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every distinct token of task text with its literal and stemmed forms.

    Tokens are made distinct before stemming, so the stemmer runs once per
    word of the vocabulary.
    """
    words = (_fields(fact)
             .select(F.explode(F.concat("_t", "_c", "_g", "_l", "_f")).alias("token"))
             .distinct())
    return words.select("token", F.col("token").alias("literal"), stemmed(F.col("token"), settings).alias("stemmed"))


def _postings_of(batch: pa.RecordBatch, stop_words: tuple[str, ...], words: list[str] | None,
                 stems: list[str] | None) -> pa.RecordBatch:
    """The postings of a batch of tasks. Words are numbered once, so the rest is sorting numbers."""
    ids, fields = batch.column(0), {"A": batch.column(1), "B": batch.column(2), "C": batch.column(3)}
    tokens_of = {k: v.flatten() for k, v in fields.items()}
    distinct = pa.concat_arrays(list(tokens_of.values())).unique()
    literal = distinct.to_pylist()
    starts = None if stems is None else tuple(map(stem_prefix, stems))
    stemmed_words = [None if w in stop_words or (starts is not None and not w.startswith(starts)) else porter_stem(w)
                     for w in literal]
    lexemes = sorted({*literal, *stemmed_words} - {None})
    number = {x: n for n, x in enumerate(lexemes)}
    wanted = {"A": None if stems is None else set(stems), "B": None if words is None else set(words)}
    wanted["C"] = wanted["B"]
    keys, places = [], []
    for w, (weight, column) in enumerate(fields.items()):
        forms = stemmed_words if weight == "A" else literal
        allowed = wanted[weight]
        codes = np.array([number[x] if x is not None and (allowed is None or x in allowed) else -1 for x in forms], "int64")
        code = codes[pc.index_in(tokens_of[weight], value_set=distinct).to_numpy(zero_copy_only=False)] if len(forms) else codes
        lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(ids)), lengths)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
        keys.append(((code * len(ids) + row) * 3 + w)[code >= 0])
        places.append(place[code >= 0])
    key, place = np.concatenate(keys), np.concatenate(places)
    order = np.argsort(key, kind="stable")
    found, first, count = np.unique(key[order], return_index=True, return_counts=True)
    task = found // 3 % max(len(ids), 1)
    return pa.RecordBatch.from_arrays([
        ids.take(pa.array(task)), pa.array(["A", "B", "C"]).take(pa.array(found % 3)),
        pa.array(lexemes, pa.string()).take(pa.array(found // 3 // max(len(ids), 1))), pa.array(count, pa.int32()),
        pa.ListArray.from_arrays(pa.array(np.append(first, len(place)), pa.int32()), pa.array(place[order], pa.int32()))],
        names=["todo_id", "weight", "lexeme", "frequency", "positions"])


def search_postings(fact: DataFrame, settings: Settings = DEFAULT, term: str | None = None) -> DataFrame:
    """One row per (task, weight, lexeme) with its frequency and 1-based positions.

    Positions count tokens across the weight's fields in order (title,
    content, then list and folder for B), stop words included. ``fact`` holds a
    task in one row, so its postings are made where the row is and no word is
    shuffled. With ``term`` only the postings that a search for it reads are built,
    and only words that begin like one of its stems are stemmed.
    """
    words = stems = None
    if term is not None:
        words = [r[0] for r in fact.sparkSession.range(1).select(F.explode(tokens(F.lit(term)))).distinct().collect()]
        stems = sorted({porter_stem(w) for w in words if w not in settings.stop_words})
    stop_words = settings.stop_words
    texts = _fields(fact).select("todo_id", F.concat("_t", "_c"), F.concat("_t", "_c", "_l", "_f"), "_g")
    return texts.mapInArrow(lambda batches: (_postings_of(b, stop_words, words, stems) for b in batches), POSTING_SCHEMA)


def weight_value(weight: Column, settings: Settings = DEFAULT) -> Column:
    """The weight's value as an exact decimal, so equal ranks compare equal."""
    expr = None
    for name, value in settings.search_weights:
        v = F.lit(str(value)).cast("decimal(6,3)")
        expr = F.when(weight == name, v) if expr is None else expr.when(weight == name, v)
    return expr


def query_words(requests: DataFrame, query_col: str = "query") -> DataFrame:
    """One row per (request, word): the tokens of the whitespace-separated words
    of the query, double quotes ignored; a word starting with '-' excludes."""
    words = requests.select("request_id", F.explode(F.split(F.trim(F.replace(F.col(query_col), F.lit('"'), F.lit(""))),
                                                            r"\s+")).alias("_w"))
    return (words.select("request_id", F.col("_w").startswith("-").alias("excluded"),
                         F.explode(tokens(F.col("_w"))).alias("word"))
                 .distinct())


def word_lexemes(words: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each query word's acceptable postings: its stem under A (none for a stop
    word) and the literal word under B and C."""
    forms = F.array(
        F.struct(F.lit("A").alias("weight"), stemmed(F.col("word"), settings).alias("lexeme")),
        F.struct(F.lit("B").alias("weight"), F.col("word").alias("lexeme")),
        F.struct(F.lit("C").alias("weight"), F.col("word").alias("lexeme")))
    return (words.select("*", F.explode(forms).alias("_f"))
                 .select(*words.columns, "_f.weight", "_f.lexeme")
                 .filter(F.col("lexeme").isNotNull()))


def match_requests(postings: DataFrame, words: DataFrame, settings: Settings = DEFAULT,
                   salted: bool = True) -> DataFrame:
    """Per (request, task): rank over the matched include postings, the number of
    include words matched and whether an exclusion word is present."""
    wanted = word_lexemes(words, settings)
    p = postings.select("todo_id", "weight", "lexeme", "frequency")
    if salted:
        hits = salted_join(p, wanted, ["weight", "lexeme"], "inner", "todo_id", settings.salt_buckets)
    else:
        hits = p.join(F.broadcast(wanted), ["weight", "lexeme"], "inner")
    per_posting = hits.groupBy("request_id", "todo_id", "weight", "lexeme").agg(
        F.first("frequency").alias("frequency"),
        F.collect_set(F.when(~F.col("excluded"), F.col("word"))).alias("_words"),
        F.max(F.col("excluded").cast("int")).alias("_excl"),
        F.max((~F.col("excluded")).cast("int")).alias("_incl"))
    return per_posting.groupBy("request_id", "todo_id").agg(
        F.sum(F.when(F.col("_incl") == 1, weight_value(F.col("weight"), settings) * F.col("frequency")))
         .alias("rank"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_words")))).alias("matched_words"),
        (F.max("_excl") == 1).alias("has_excluded"))


def include_counts(words: DataFrame) -> DataFrame:
    return words.groupBy("request_id").agg(
        F.count_distinct(F.when(~F.col("excluded"), F.col("word"))).alias("include_words"))


def search_tasks(fact: DataFrame, postings: DataFrame, term: str, settings: Settings = DEFAULT) -> DataFrame:
    """Open tasks holding every word of ``term``, with their weighted rank.

    The term's word list is bounded by the term itself, so it is broadcast.
    """
    spark = fact.sparkSession
    request = spark.createDataFrame([(0, term)], "request_id bigint, query string")
    words = (request.select("request_id", F.lit(False).alias("excluded"),
                            F.explode(tokens(F.col("query"))).alias("word")).distinct())
    need = include_counts(words)
    matched = (match_requests(postings, words, settings, salted=False)
               .join(F.broadcast(need), "request_id")
               .filter(F.col("matched_words") == F.col("include_words")))
    tasks = fact.filter(F.col("todo_id").isNotNull() & (F.col("todo_status") == OPEN))
    link = task_link(F.col("todo_projectid"), F.col("todo_id"), settings)
    return (matched.join(tasks, "todo_id")
                   .select("todo_id", "todo_title", "todo_content", "list_name", "folder_name", "todo_tags",
                           link.alias("link"), "todo_duedate", F.col("rank").cast("double").alias("rank")))


def page_bounds(requests: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    page = F.coalesce(F.col("page"), F.lit(1))
    size = F.coalesce(F.col("page_size"), F.lit(settings.default_page_size))
    return requests.select("request_id", ((page - 1) * size + 1).alias("_first"), (page * size).alias("_last"))


def top_pages(ranked: DataFrame, bounds: DataFrame, order: list[Column], value_cols: list[str]) -> DataFrame:
    """Cut each request's ordered results to its page, numbered by position.

    The window keeps a literal bound (the largest page end), so Spark applies
    a partial per-task top-k before the shuffle.
    """
    largest = bounds.agg(F.max("_last")).first()[0] or 0
    w = Window.partitionBy("request_id").orderBy(*order)
    numbered = ranked.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= F.lit(largest))
    return (numbered.join(bounds, "request_id")
                    .filter(F.col("position").between(F.col("_first"), F.col("_last")))
                    .select("request_id", F.col("position").cast("int"), *value_cols))


def pages_without(asked: DataFrame, excluded: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Where the tasks of each request's page stand when some tasks are left out.

    ``asked`` holds per request the run of positions it may read (``_key``, ``_lo`` to
    ``_hi``) and its page (``_first`` to ``_last``); ``excluded`` the positions to leave
    out (``request_id``, ``_pos``). Between two excluded tasks the places of the others
    differ from their positions by a constant, so each gap is cut to the page by
    arithmetic and only the rows of the page are generated. Returns ``request_id``,
    ``_key``, ``_pos`` and the place in the results as ``position``.
    """
    run = asked.select("request_id", "_lo", "_hi")
    inside = (salted_join(excluded, run, ["request_id"], "inner", "_pos", settings.salt_buckets)
              .filter(F.col("_pos").between(F.col("_lo"), F.col("_hi")))
              .select("request_id", (F.col("_pos") - F.col("_lo") + 1).alias("_at")).distinct())
    scanned = ordered_scan(inside, ["request_id"], ["_at"], counts_before={"_left_out": F.lit(1)},
                           previous={"_before": F.col("_at")}, blocks=settings.scan_blocks)
    gaps = scanned.select("request_id", "_left_out", (F.coalesce("_before", F.lit(0)) + 1).alias("_from"),
                          (F.col("_at") - 1).alias("_to"))
    ends = inside.groupBy("request_id").agg(F.count(F.lit(1)).alias("_left_out"), F.max("_at").alias("_at"))
    last = (run.join(ends, "request_id", "left")
               .select("request_id", F.coalesce("_left_out", F.lit(0)).alias("_left_out"),
                       (F.coalesce("_at", F.lit(0)) + 1).alias("_from"), (F.col("_hi") - F.col("_lo") + 1).alias("_to")))
    first_place = F.greatest(F.col("_from") - F.col("_left_out"), F.col("_first"))
    last_place = F.least(F.col("_to") - F.col("_left_out"), F.col("_last"))
    return (salted_join(gaps.unionByName(last), asked, ["request_id"], "inner", "_from", settings.salt_buckets)
            .withColumns({"_a": first_place, "_b": last_place}).filter(F.col("_a") <= F.col("_b"))
            .select("request_id", "_key", "_lo", "_left_out", F.explode(F.sequence("_a", "_b")).alias("_place"))
            .select("request_id", "_key", (F.col("_place") + F.col("_left_out") + F.col("_lo") - 1).alias("_pos"),
                    F.col("_place").cast("int").alias("position")))


def request_terms(words: DataFrame) -> DataFrame:
    """The words of each request as the terms of one alternative."""
    term = F.struct(F.lit(0).alias("alternative"), "excluded", F.col("word").alias("term"))
    return words.groupBy("request_id").agg(F.collect_list(term).alias("terms"))


def batch_search(fact: DataFrame, postings: DataFrame, requests: DataFrame,
                 settings: Settings = DEFAULT) -> DataFrame:
    """Every request's page of open tasks by rank (descending), then task id.

    A request whose only words are exclusions matches every open task without
    them (rank 0).
    """
    terms = request_terms(query_words(requests.filter(F.col("query").isNotNull())))
    open_ids = fact.filter(F.col("todo_status") == OPEN).select("todo_id")
    found, asked = found_tasks(open_ids, postings, page_bounds(requests, settings).join(terms, "request_id"), settings=settings)
    return (pages(found, asked, [F.col("rank").desc(), F.col("todo_id")])
            .select("request_id", F.col("position").cast("int"), "todo_id", "rank"))


def browse_tasks(fact: DataFrame, postings: DataFrame, requests: DataFrame,
                 settings: Settings = DEFAULT) -> DataFrame:
    """One page of tasks per browse request, ordered by due time then id.

    Filters: every query word is a whole word (token) of the title, content,
    list name, folder name or tags; '-word' excludes; list id, status and an
    inclusive due-date range. Titles are looked up for the tasks of the pages only.
    """
    terms = request_terms(query_words(requests.filter(F.col("query").isNotNull())))
    asked = (page_bounds(requests, settings).join(requests.select("request_id", *FILTERS), "request_id")
             .join(terms, "request_id", "left").withColumn("terms", F.coalesce("terms", F.array().cast(terms.schema["terms"].dataType))))
    tasks = fact.select("todo_id", "todo_projectid", "todo_status", "todo_duedate")
    found, asked = found_tasks(tasks, postings, asked, "BC", by_due=True, settings=settings)
    return (pages(found, asked, [F.col("todo_duedate").asc_nulls_last(), F.col("todo_id")])
            .join(fact.select("todo_id", "todo_title"), "todo_id")
            .select("request_id", F.col("position").cast("int"), "todo_id", "todo_title", "todo_duedate"))


def query_phrases(requests: DataFrame, query_col: str = "query") -> DataFrame:
    """One row per (request, phrase, index, word) for each double-quoted phrase
    of the query; ``index`` is the word's 0-based place in the phrase."""
    quoted = requests.select("request_id", F.posexplode(
        F.regexp_extract_all(F.col(query_col), F.lit(r'"([^"]*)"'), 1)).alias("phrase", "_text"))
    return (quoted.select("request_id", "phrase", F.posexplode(tokens(F.col("_text"))).alias("index", "word")))


def phrase_search(fact: DataFrame, postings: DataFrame, requests: DataFrame,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Open tasks holding every quoted phrase of a request as consecutive words.

    The literal postings name the tasks with all words of a phrase; in their text,
    title to folder name, the words then have to stand together.
    """
    words = query_phrases(requests.filter(F.col("query").isNotNull()))
    phrases = words.groupBy("request_id", "phrase").agg(F.array_sort(F.collect_list(F.struct("index", "word"))).alias("words"))
    terms = request_terms(phrases.select("request_id", F.lit(False).alias("excluded"),
                                         F.array_join("words.word", " ").alias("word")).distinct())
    text = F.concat(*[F.transform(tokens(F.col(c)), lambda word: F.concat(word, F.lit(" ")))
                      for c in ("todo_title", "todo_content", "list_name", "folder_name")])
    tasks = fact.filter(F.col("todo_status") == OPEN).select("todo_id", F.concat(F.lit(" "), F.array_join(text, "")).alias("text"))
    found, asked = found_tasks(tasks, postings, terms.withColumn("_last", F.lit(None).cast("int")), "B", settings=settings)
    return found.join(asked, "asked_as").select("request_id", "todo_id")

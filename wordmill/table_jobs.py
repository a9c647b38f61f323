"""Every job over a table folder, as a function of (spark, folder).

A table folder holds ``corpus_lines``, ``file_events``, ``skip_lists``,
``count_shards`` and ``count_requests`` as Parquet. Each function reads what
it needs, runs its plan and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from wordmill.operators import approx as AP
from wordmill.operators import bursts as BU
from wordmill.operators import changes as CH
from wordmill.operators import counts as C
from wordmill.operators import index as IX
from wordmill.operators import languages as LA
from wordmill.operators import laws as LW
from wordmill.operators import names as NA
from wordmill.operators import phrases as PH
from wordmill.operators import related as RE
from wordmill.operators import reports as R
from wordmill.operators import search as SE
from wordmill.operators import tokens as TK
from wordmill.operators import topics as TO
from wordmill.operators.joins import join_small
from wordmill.plans import incremental as INC
from wordmill.plans import jobs as J
from wordmill.session import fresh_folder
from wordmill.sinks import text as S
from wordmill.sources import corpus as CO
from wordmill.sources import counts as SC
from wordmill.sources import skip_lists as SK
from wordmill.sources.skip_lists import scan_skip_list_files
from wordmill.sources.tables import EVENTS, LINES, REQUESTS, SHARDS, SKIP_LISTS, read_table
from wordmill.streaming.daily import daily_counts
from wordmill.streaming.file_state import upsert_file_state
from wordmill.streaming.store import TableStore

TERM_IDS = StructType(
    [StructField("word", StringType()), StructField("term_id", LongType()), StructField("first_day", DateType())]
)

SkipLists = str | Sequence[str] | None


# ---------------------------------------------------------------- inputs


def corpus(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """The corpus folder's present contents (or as of an instant)."""
    return CO.current_corpus(read_table(spark, folder, LINES), read_table(spark, folder, EVENTS), as_of)


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, offset, word): the tokens of the corpus."""
    return TK.tokens(corpus(spark, folder))


def skip_list(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame | None:
    """Entries of the named skip lists, or None for no list."""
    if lists is None:
        return None
    return SK.scan_skip_list_table(read_table(spark, folder, SKIP_LISTS), lists)


def kept_tokens(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """Tokens left after the skip list."""
    return TK.remove_stop_words(corpus_tokens(spark, folder), skip_list(spark, folder, lists))


def kept_term_frequency(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """(word, doc_id, tf) of the tokens left after the skip lists."""
    return C.term_frequency(kept_tokens(spark, folder, lists))


def corpus_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """(word, freq) over the whole corpus."""
    return C.word_count(corpus_tokens(spark, folder))


def corpus_stop_words(spark: SparkSession, folder: str, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """(word, freq) of the words counted more than ``threshold`` times."""
    return C.stop_words(corpus_word_count(spark, folder), threshold)


# ---------------------------------------------------------------- corpus state


def current_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, offset, text, modified_at): latest version of each readable file, deleted files left out, copies collapsed."""
    return corpus(spark, folder)


def corpus_as_of(spark: SparkSession, folder: str, as_of: str = "2026-11-01 00:00:00") -> DataFrame:
    """The corpus as it stood at ``as_of`` (UTC), rebuilt from versions and deletions seen by then."""
    return corpus(spark, folder, as_of)


def current_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One state row per path from the change feed: latest version, size, language, deleted flag.

    The state is a table stored in ``out``, to which a later run adds the events it hasn't seen.
    """
    return upsert_file_state(spark, read_table(spark, folder, EVENTS), out or fresh_folder(spark, "file-state"))


# ---------------------------------------------------------------- tokens


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, offset, piece): every lower-cased word run of every corpus line, before filtering."""
    return TK.tokenize(corpus(spark, folder))


def filter_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, offset, word): the tokens, word runs made only of a-z and 0-9."""
    return corpus_tokens(spark, folder)


def remove_stop_words(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """(doc_id, offset, word): the tokens whose word is not a skip-list entry."""
    return kept_tokens(spark, folder, lists)


def scan_skip_list(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """(entry): distinct entries of the named skip lists."""
    return SK.scan_skip_list_table(read_table(spark, folder, SKIP_LISTS), lists or [])


# ---------------------------------------------------------------- counts


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """(word, freq): occurrences of every word in the corpus."""
    return corpus_word_count(spark, folder)


def stop_words(spark: SparkSession, folder: str, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """(word, freq) strictly above ``threshold``."""
    return corpus_stop_words(spark, folder, threshold)


def rank_stop_words(spark: SparkSession, folder: str, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """(rank, word, freq): stop words ranked by count, ties by word."""
    return C.rank_stop_words(corpus_stop_words(spark, folder, threshold))


def top_k_stop_words(
    spark: SparkSession, folder: str, threshold: int = C.DEFAULT_THRESHOLD, k: int = C.DEFAULT_TOP_K
) -> DataFrame:
    """The first ``k`` ranked stop words."""
    return C.top_k_stop_words(corpus_stop_words(spark, folder, threshold), k)


def term_frequency(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """(word, doc_id, tf) after the skip lists."""
    return kept_term_frequency(spark, folder, lists)


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """(word, df, cf): documents holding each word and its total count."""
    return C.document_frequency(corpus_tokens(spark, folder))


def document_word_count(
    spark: SparkSession, folder: str, doc: str | None = None, lists: SkipLists = SK.DEFAULT_LIST
) -> DataFrame:
    """One row (doc_id, n_words) for the named document after the skip lists; 0 when unknown."""
    return C.document_word_count(kept_tokens(spark, folder, lists), doc)


def document_word_counts_all(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """(doc_id, n_words) for every document after the skip lists, 0 included.

    One aggregation over the lines: lines without tokens still give their
    document a row, so no join with the document list is needed.
    """
    return R.document_word_counts(corpus(spark, folder), skip_list(spark, folder, lists))


def top_words_per_document(
    spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST, k: int = 5
) -> DataFrame:
    """(doc_id, rank, word, tf): each document's ``k`` most frequent remaining words."""
    return C.top_words_per_document(kept_term_frequency(spark, folder, lists), k)


# ---------------------------------------------------------------- indexes


def inverted_index(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """(word, docs): the document of every occurrence, sorted, after the skip lists."""
    return IX.inverted_index(kept_term_frequency(spark, folder, lists))


def frequency_index(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """(word, postings): each document once with its count, sorted by document."""
    return IX.frequency_index(kept_term_frequency(spark, folder, lists))


def number_terms(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST, start: int = 1) -> DataFrame:
    """(term_id, word): dense ids in word order from ``start``."""
    return IX.number_terms(kept_term_frequency(spark, folder, lists), start)


# ---------------------------------------------------------------- saved counts


def scan_word_counts(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Parse one saved run (the first in name order when none is named); fails on a bad line."""
    shards = read_table(spark, folder, SHARDS)
    if run is None:
        first = shards.agg(F.min("run")).first()[0]
        run = first
    return SC.scan_word_counts(shards.where(F.col("run") == F.lit(run)))


def validate_word_count_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """(run, shard, line_no, line) of every saved count line that cannot be parsed, as a quarantine table in ``out``."""
    return J.saved(spark, SC.rejected_count_lines(read_table(spark, folder, SHARDS)), out or fresh_folder(spark, "quarantine"))


def merge_word_count_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """(word, freq, n_runs): accepted counts of all saved runs summed per word.

    Writes this table to ``out/counts`` and the lines set aside to ``out/quarantine``.
    """
    out = out or fresh_folder(spark, "merged-counts")
    validate_word_count_lines(spark, folder, f"{out}/quarantine")
    return J.saved(spark, SC.merge_count_runs(read_table(spark, folder, SHARDS)), f"{out}/counts")


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """The table of document word-count requests."""
    return read_table(spark, folder, REQUESTS)


def requested_document_word_counts(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """(request_id, doc_name, n_words): every request answered in one pass."""
    counts = R.document_word_counts(corpus(spark, folder), skip_list(spark, folder, lists))
    return R.requested_word_counts(requests(spark, folder), counts)


# ---------------------------------------------------------------- reports


def corpus_profile(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """(doc_id, n_lines, n_tokens, n_distinct, n_after_skip) per document."""
    return R.corpus_profile(corpus(spark, folder), skip_list(spark, folder, lists))


def corpus_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row of corpus totals and the top word."""
    return R.corpus_totals(corpus(spark, folder), C.term_frequency(corpus_tokens(spark, folder)))


def tokenless_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_lines) of documents without any token."""
    return R.tokenless_documents(corpus(spark, folder))


def stop_word_coverage(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """(doc_id, n_tokens, n_skipped, share): how much of each document the skip lists remove."""
    return R.stop_word_coverage(corpus(spark, folder), skip_list(spark, folder, lists))


def skip_list_hits(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """(entry, hits): tokens each skip-list entry removes; 0 for entries that never match."""
    return R.skip_list_hits(corpus_tokens(spark, folder), scan_skip_list(spark, folder, lists))


def threshold_sweep(spark: SparkSession, folder: str, thresholds: Sequence[int] = R.DEFAULT_THRESHOLDS) -> DataFrame:
    """(threshold, n_words, n_tokens, share) for candidate stop-word thresholds."""
    return R.threshold_sweep(corpus_word_count(spark, folder), thresholds)


def rejected_word_runs(spark: SparkSession, folder: str) -> DataFrame:
    """(piece, occurrences, n_documents) of word runs the ASCII rule drops."""
    return R.rejected_word_runs(TK.tokenize(corpus(spark, folder)))


def line_quality_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per path: readability, rows, copies, versions, empty/blank/CR/overlong lines, as a table in ``out``."""
    return J.saved(spark, R.line_quality_report(read_table(spark, folder, LINES)), out or fresh_folder(spark, "line-quality"))


def stop_words_by_language(spark: SparkSession, folder: str, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """(lang, word, freq) above ``threshold`` within each file language."""
    tf = C.term_frequency(corpus_tokens(spark, folder))
    return R.stop_words_by_language(tf, current_files(spark, folder), threshold)


def late_file_report(spark: SparkSession, folder: str, lateness_seconds: int = 24 * 3600) -> DataFrame:
    """Changes noticed more than ``lateness_seconds`` after they happened."""
    return R.late_file_report(read_table(spark, folder, EVENTS), lateness_seconds)


# ---------------------------------------------------------------- estimates and laws


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row with the estimated vocabulary size (HyperLogLog)."""
    return AP.approx_distinct_words(corpus_tokens(spark, folder))


def approx_stop_words(spark: SparkSession, folder: str, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """(word, freq_estimate) above ``threshold``, counted in one pass."""
    return AP.approx_stop_words(corpus_tokens(spark, folder), threshold)


def approx_top_k_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """(rank, word, freq_estimate) of the ``k`` most frequent words, from bounded summaries that forget the tail."""
    return AP.approx_top_k_words(corpus_tokens(spark, folder), k)


def approx_document_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """(q, n_tokens): document-length quantiles at 0.5, 0.9 and 0.99."""
    lengths = R.document_stats(corpus(spark, folder), None, distinct=False)
    return AP.approx_length_quantiles(lengths)


def sampled_word_count(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """(word, freq_estimate) from a hash sample of lines, scaled by the fraction."""
    sample = AP.sample_lines(corpus(spark, folder), fraction, seed)
    return AP.scaled_counts(TK.tokens(sample), fraction)


def approx_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """(word, df_estimate) from a mergeable sketch per word."""
    return AP.approx_document_frequency(corpus_tokens(spark, folder))


def zipf_fit(spark: SparkSession, folder: str) -> DataFrame:
    """One row (s, a, n_words): the rank-frequency law fitted on logarithms."""
    return LW.zipf_fit(corpus_word_count(spark, folder))


def heaps_fit(spark: SparkSession, folder: str) -> DataFrame:
    """One row (b, k, n_points): the vocabulary-growth law fitted on logarithms."""
    docs = corpus(spark, folder)
    points = LW.heaps_points(C.term_frequency(TK.tokens(docs)), docs)
    return LW.heaps_fit(points)


# ---------------------------------------------------------------- programs and writers


def stop_word_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The stop-word program: counts, ranked list and top ten written below ``out``; returns the ranked stop words."""
    out = out or fresh_folder(spark, "stop-words")
    return J.stop_word_program(spark, corpus_tokens(spark, folder), f"{out}/counts", f"{out}/list", f"{out}/top")


def stop_word_job_tuned(
    spark: SparkSession, folder: str, num_shards: int = 1, compress: bool = False, lists: SkipLists = None, out: str | None = None
) -> DataFrame:
    """The tuned program; a skip list is accepted and, as in the plain program, not applied."""
    out = out or fresh_folder(spark, "stop-words-tuned")
    options = J.WriteOptions(num_shards=num_shards, compress=compress, overwrite=True)
    return J.stop_word_program(
        spark, corpus_tokens(spark, folder), f"{out}/counts", f"{out}/list", f"{out}/top", options=options
    )


def inverted_index_job(
    spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST, doc: str | None = None,
    num_shards: int = 1, compress: bool = False, out: str | None = None,
) -> DataFrame:
    """The inverted-index program: numbered index lines and one document's report written; returns the index."""
    out = out or fresh_folder(spark, "inverted-index")
    options = J.WriteOptions(num_shards=num_shards, compress=compress, overwrite=True)
    return J.inverted_index_program(spark, corpus_tokens(spark, folder), skip_list(spark, folder, lists), out, doc, options)


def frequency_index_job(
    spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST, num_shards: int = 1, compress: bool = False,
    doc: str | None = None, out: str | None = None,
) -> DataFrame:
    """The frequency-index program: numbered index lines written; returns the index.

    ``doc`` is accepted for the same command line as the inverted-index program and ignored.
    """
    out = out or fresh_folder(spark, "frequency-index")
    options = J.WriteOptions(num_shards=num_shards, compress=compress, overwrite=True)
    return J.frequency_index_program(spark, corpus_tokens(spark, folder), skip_list(spark, folder, lists), out, options)


def discover_then_index_job(spark: SparkSession, folder: str, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Discover stop words, save the list, read it back and index without those words."""
    return J.discover_then_index_program(spark, corpus_tokens(spark, folder), fresh_folder(spark, "discover"), threshold)


def index_consistency_check(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """One row comparing token, tf, posting and document totals; fails the job unless all agree."""
    docs = corpus(spark, folder)
    kept = TK.remove_stop_words(TK.tokens(docs), skip_list(spark, folder, lists))
    tf = J.saved(spark, C.term_frequency(kept), fresh_folder(spark, "tf"))
    check = J.consistency_check(
        kept, tf, IX.inverted_index(tf), IX.frequency_index(tf), C.document_word_counts(docs, kept)
    )
    return J.require_consistent(check)


def write_word_counts(spark: SparkSession, folder: str, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Write stop-word counts as 'word<TAB>freq' files; returns the lines read back."""
    out = fresh_folder(spark, "counts")
    S.write_word_counts(corpus_stop_words(spark, folder, threshold), out)
    return S.read_lines(spark, out)


def write_stop_word_list(
    spark: SparkSession, folder: str, threshold: int = C.DEFAULT_THRESHOLD, out: str | None = None
) -> DataFrame:
    """Write the ranked list as one 'word, <TAB>freq' file; returns its numbered lines."""
    out = out or fresh_folder(spark, "stop-list")
    S.write_stop_word_list(C.rank_stop_words(corpus_stop_words(spark, folder, threshold)), out)
    return S.read_numbered_lines(spark, out)


def write_top_k(spark: SparkSession, folder: str, threshold: int = C.DEFAULT_THRESHOLD, k: int = C.DEFAULT_TOP_K) -> DataFrame:
    """Write the top k as 'freq<TAB>word' lines; returns its numbered lines."""
    out = fresh_folder(spark, "top-k")
    S.write_top_k(C.top_k_stop_words(corpus_stop_words(spark, folder, threshold), k), out)
    return S.read_numbered_lines(spark, out)


def write_counts_csv(spark: SparkSession, folder: str, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Write the stop-word counts as CSV with the header 'word, frequency'; returns its lines."""
    out = fresh_folder(spark, "counts-csv")
    S.write_counts_csv(corpus_stop_words(spark, folder, threshold), out)
    return S.read_lines(spark, out)


def write_inverted_index(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """Write 'id word<TAB>doc, doc' lines; returns them read back."""
    out = fresh_folder(spark, "inverted-index-lines")
    S.write_inverted_index(IX.numbered_index(inverted_index(spark, folder, lists), 1), out, num_shards=None)
    return S.read_lines(spark, out)


def write_frequency_index(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """Write 'id word<TAB>doc#tf,doc#tf' lines; returns them read back."""
    out = fresh_folder(spark, "frequency-index-lines")
    S.write_frequency_index(IX.numbered_index(frequency_index(spark, folder, lists), 0), out, num_shards=None)
    return S.read_lines(spark, out)


def write_word_count_report(
    spark: SparkSession, folder: str, doc: str | None = None, lists: SkipLists = SK.DEFAULT_LIST
) -> DataFrame:
    """Write 'N words in file DOC' for one document; returns the line."""
    out = fresh_folder(spark, "report")
    S.write_word_count_report(document_word_count(spark, folder, doc, lists), out)
    return S.read_lines(spark, out)


def write_sharded(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Write all word counts into ``n`` files by word; returns (shard, word, freq) read back."""
    out = fresh_folder(spark, "sharded")
    S.write_word_counts(corpus_word_count(spark, folder), out, num_shards=n)
    parsed = SC.parse_count_lines(S.read_shard_lines(spark, out))
    return parsed.select("shard", "word", "freq")


def write_compressed(spark: SparkSession, folder: str, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Write the stop-word counts Snappy-compressed; returns the lines read back."""
    out = fresh_folder(spark, "compressed")
    S.write_word_counts(corpus_stop_words(spark, folder, threshold), out, compression="snappy")
    return S.read_lines(spark, out)


def write_overwrite(spark: SparkSession, folder: str, first: int = 4000, second: int = 400) -> DataFrame:
    """Write counts at ``first`` then at ``second`` into the same folder; returns what remains."""
    out = fresh_folder(spark, "overwrite")
    counts = J.saved(spark, corpus_word_count(spark, folder), fresh_folder(spark, "word-count"))
    S.write_word_counts(C.stop_words(counts, first), out)
    S.write_word_counts(C.stop_words(counts, second), out, mode="overwrite")
    return S.read_lines(spark, out)


def word_counts_round_trip(spark: SparkSession, folder: str, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Write stop-word counts and parse them back with the fixed schema."""
    out = fresh_folder(spark, "round-trip")
    S.write_word_counts(corpus_stop_words(spark, folder, threshold), out)
    return SC.read_count_files(spark, out)


def stop_list_round_trip(spark: SparkSession, folder: str, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Write the ranked list and read it back as a skip list."""
    out = fresh_folder(spark, "stop-list-round-trip")
    S.write_stop_word_list(C.rank_stop_words(corpus_stop_words(spark, folder, threshold)), out)
    return scan_skip_list_files(spark, out)


# ---------------------------------------------------------------- incremental jobs


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """(day, new_words, total_words): first-seen words per day of modification."""
    return INC.vocabulary_growth(read_table(spark, folder, LINES))


def stable_term_ids(
    spark: SparkSession, folder: str, cutoffs: Sequence[str] = ("2026-10-01 00:00:00", "2026-11-01 00:00:00")
) -> DataFrame:
    """Term ids assigned run by run: one run per period between ``cutoffs``, then the rest.

    Each run reads only the lines modified in its period, adds ids for words
    not yet numbered, and stores the whole id table as a new version.
    """
    lines = read_table(spark, folder, LINES)
    store = TableStore(spark, fresh_folder(spark, "term-ids"))
    bounds = [None, *cutoffs, None]
    table = None
    for run, (after, upto) in enumerate(zip(bounds[:-1], bounds[1:])):
        candidates = INC.first_days(INC.lines_between(lines, after, upto))
        store.append("term_ids", INC.extend_term_ids(table, candidates), run)
        store.commit(run)
        table = store.read_slice("term_ids", run, TERM_IDS)
    return table


def incremental_index_update(
    spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST, since: str = "2026-11-01 00:00:00"
) -> DataFrame:
    """Build the frequency index as of ``since``, then update it with every later change.

    Only documents changed after ``since`` are re-tokenized, and only the words
    they hold are regrouped; the result equals a full rebuild and is published
    as index lines.
    """
    lines, events = read_table(spark, folder, LINES), read_table(spark, folder, EVENTS)
    skip = skip_list(spark, folder, lists)
    work = fresh_folder(spark, "incremental-index")
    before = CO.current_corpus(lines, events, since)
    tf0 = J.saved(spark, C.term_frequency(TK.remove_stop_words(TK.tokens(before), skip)), f"{work}/tf0")
    index0 = J.saved(spark, IX.frequency_index(tf0), f"{work}/index0")
    changed = J.saved(spark, INC.changed_paths(lines, events, since), f"{work}/changed")
    tf1 = J.saved(spark, INC.update_term_frequency(tf0, lines, events, changed, skip), f"{work}/tf1")
    index1 = INC.update_frequency_index(index0, tf0, tf1, changed)
    numbered = J.saved(spark, IX.numbered_index(index1, 0), f"{work}/index1")
    S.write_frequency_index(numbered, f"{work}/published", num_shards=None)
    return numbered


def stop_list_drift(
    spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST, threshold: int = C.DEFAULT_THRESHOLD
) -> DataFrame:
    """Compare a saved skip list with the corpus's stop words today: kept, stale and missing words."""
    return R.stop_list_drift(corpus_word_count(spark, folder), scan_skip_list(spark, folder, lists), threshold)


def incremental_stop_words(
    spark: SparkSession, folder: str, threshold: int = C.DEFAULT_THRESHOLD, since: str = "2026-11-01 00:00:00"
) -> DataFrame:
    """(rank, word, freq): the stop words after all changes since an instant, from maintained counts of all words.

    The update reads only the text of changed documents, takes away their old
    words and adds their new ones. Counts and ranked list are saved.
    """
    lines, events = read_table(spark, folder, LINES), read_table(spark, folder, EVENTS)
    work = fresh_folder(spark, "incremental-stop-words")
    counts = J.saved(spark, C.word_count(TK.tokens(CO.current_corpus(lines, events, since))), f"{work}/counts-before")
    changed = J.saved(spark, INC.changed_paths(lines, events, since), f"{work}/changed")
    touched = join_small(lines, changed, ["path"], "left_semi", salt=F.col("offset"))
    before, after = (TK.tokens(CO.current_corpus(touched, events, as_of)) for as_of in (since, None))
    updated = J.saved(spark, INC.update_word_counts(counts, before, after), f"{work}/counts")
    ranked = C.rank_stop_words(C.stop_words(updated, threshold))
    S.write_stop_word_list(ranked, f"{work}/stop-list")
    return ranked


# ---------------------------------------------------------------- words together, and deliveries


def collocations(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """(first_word, second_word, n_pairs, lift): words that stand side by side, and how much more often than by chance."""
    return SE.collocations(SE.word_pairs(corpus(spark, folder), skip_list(spark, folder, lists)))


def search_documents(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST) -> DataFrame:
    """(list_name, line_no, doc_id, n_hits, score): documents that hold all words of a search.

    Neighbouring lines of the word lists stand in for typed searches.
    """
    lines = read_table(spark, folder, SKIP_LISTS).where(F.col("list_name") != SK.DEFAULT_LIST)
    return SE.search_documents(corpus(spark, folder), SE.neighbouring_line_searches(lines), skip_list(spark, folder, lists))


def corpus_delivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """(path, modified_at, size_bytes, read_bytes, status): whether every announced file version arrived whole."""
    return CO.delivery_check(read_table(spark, folder, LINES), read_table(spark, folder, EVENTS))


# ---------------------------------------------------------------- documents compared, topics, phrases


def related_documents(spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST, k: int = 10) -> DataFrame:
    """(doc_id, other_id, similarity): for every document about the ``k`` that are most like it by their words."""
    docs = corpus(spark, folder)
    tf = C.term_frequency(TK.remove_stop_words(TK.tokens(docs), skip_list(spark, folder, lists)))
    return RE.related_documents(tf, docs.select("doc_id").distinct().count(), k)


def topic_model(
    spark: SparkSession, folder: str, lists: SkipLists = SK.DEFAULT_LIST, k: int = 10, out: str | None = None
) -> DataFrame:
    """(topic, word, weight): what the corpus is about; each document's shares of the topics are written to ``out``."""
    docs = corpus(spark, folder)
    tf = C.term_frequency(TK.remove_stop_words(TK.tokens(docs), skip_list(spark, folder, lists)))
    return TO.topic_model(tf, docs, k, out)


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """(phrase, doc_id, n_hits, first_offset): every document that holds a phrase, how often, and where first.

    The opening words of the documents stand in for typed phrases.
    """
    return PH.search_opening_phrases(corpus(spark, folder))


# ---------------------------------------------------------------- names, languages, bursts


def match_requested_names(spark: SparkSession, folder: str, mistakes: int = 2) -> DataFrame:
    """(request_id, doc_name, doc_id, distance): the documents that requests mean, names typed with mistakes included."""
    return NA.match_names(read_table(spark, folder, REQUESTS), corpus(spark, folder), mistakes)


def detect_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, lang): the language of every document for which the change feed reports none."""
    docs = corpus(spark, folder)
    files = CO.current_files(read_table(spark, folder, EVENTS)).select(F.col("path").alias("doc_id"), "lang")
    documents = J.saved(spark, docs.select("doc_id").distinct().join(files, "doc_id", "left"), fresh_folder(spark, "known-languages"))
    return LA.detect_languages(TK.tokenize(docs).withColumnRenamed("piece", "word"), documents)


def word_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """(word, first_day, last_day, freq, weight): periods in which a word was written far more often than usual."""
    return BU.word_bursts(daily_counts(read_table(spark, folder, LINES)))


def file_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """(path, modified_at, change, line_no, text): the lines that every edit of a file removed and added."""
    return CH.file_version_changes(read_table(spark, folder, LINES))

import glob
import os

import pytest

from wordmill.operators import counts as C
from wordmill.operators.tokens import tokens
from wordmill.session import checkpoint_root
from wordmill.sinks import text as S
from wordmill.sources.skip_lists import scan_skip_list_files


def _file_lines(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8", newline="") as f:
            out.append(f.read())
    return out


@pytest.fixture()
def counts(spark):
    # Words that look like other types come back as the same strings.
    return spark.createDataFrame([("the", 182595), ("null", 7), ("nan", 5), ("007", 5)], "word string, freq bigint")


def test_ranked_list_top_k_and_csv(spark, scratch, counts):
    ranked = C.rank_stop_words(counts)
    S.write_stop_word_list(ranked, os.path.join(scratch, "list"))
    assert _file_lines(os.path.join(scratch, "list")) == ["the, \t182595\nnull, \t7\n007, \t5\nnan, \t5\n"]
    numbered = [(r.line_no, r.line) for r in S.read_numbered_lines(spark, os.path.join(scratch, "list")).collect()]
    assert numbered[0] == (1, "the, \t182595") and len(numbered) == 4
    entries = sorted(r.entry for r in scan_skip_list_files(spark, os.path.join(scratch, "list")).collect())
    assert entries == ["007", "nan", "null", "the"]
    S.write_top_k(C.top_k_stop_words(counts, 2), os.path.join(scratch, "top"))
    assert _file_lines(os.path.join(scratch, "top")) == ["182595\tthe\n7\tnull\n"]
    S.write_counts_csv(counts, os.path.join(scratch, "csv"))
    text = _file_lines(os.path.join(scratch, "csv"))[0].splitlines()
    assert text[0] == "word, frequency" and sorted(text[1:]) == ["007,5", "nan,5", "null,7", "the,182595"]


def test_sharded_compressed_and_overwrite(spark, scratch, small_corpus):
    counts = C.word_count(tokens(small_corpus))
    out = os.path.join(scratch, "sharded")
    S.write_word_counts(counts, out, num_shards=3, compression="snappy")
    files = glob.glob(os.path.join(out, "part-*"))
    assert 1 <= len(files) <= 3 and all(f.endswith(".snappy") for f in files)
    lines = S.read_shard_lines(spark, out).collect()
    assert sorted(r.line for r in lines) == sorted(f"{r.word}\t{r.freq}" for r in counts.collect())
    shards = {}
    for r in lines:
        shards.setdefault(r.line.split("\t")[0], set()).add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
    S.write_word_counts(C.stop_words(counts, 3), out, mode="overwrite")
    assert [r.line for r in S.read_lines(spark, out).collect()] == ["the\t4"]


def test_report_line(spark, scratch):
    row = spark.createDataFrame([("4", 104)], "doc_id string, n_words bigint")
    S.write_word_count_report(row, os.path.join(scratch, "r"))
    assert _file_lines(os.path.join(scratch, "r")) == ["104 words in file 4\n"]
    none = spark.createDataFrame([(None, 0)], "doc_id string, n_words bigint")
    S.write_word_count_report(none, os.path.join(scratch, "n"))
    assert _file_lines(os.path.join(scratch, "n")) == ["0 words in file \n"]


def test_single_index_file_is_in_word_order_though_no_task_sorts_it_whole(spark, scratch):
    index = spark.range(3000).selectExpr("id term_id", "concat('w', lpad(id * 7 % 3000, 4, '0')) word", "array(named_struct('doc_id', 'a', 'tf', id)) postings")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    # Every range stays on its own, as those of a large index do.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        S.write_frequency_index(index, os.path.join(scratch, "index"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    (text,) = _file_lines(os.path.join(scratch, "index"))
    assert [line.split("\t")[0].split(" ")[1] for line in text.splitlines()] == [f"w{i:04}" for i in range(3000)]
    ranges = max(glob.glob(os.path.join(checkpoint_root(spark).removeprefix("file:"), "sorted-lines-*")), key=os.path.getmtime)
    assert len(glob.glob(os.path.join(ranges, "part-*.parquet"))) > 1

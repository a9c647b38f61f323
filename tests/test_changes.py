import random
from collections import defaultdict

from tests.conftest import LINES_DDL, ts
from wordmill.operators.changes import file_version_changes, heaviest_chain


def fewest_changes(old, new):
    """Lines to remove and add at least, by the table of longest common subsequences."""
    row = [0] * (len(new) + 1)
    for a in old:
        above = row[:]
        for j, b in enumerate(new, 1):
            row[j] = above[j - 1] + 1 if a == b else max(above[j], row[j - 1])
    return len(old) + len(new) - 2 * row[-1]


def check(spark, files):
    """Changes of {path: [lines of each version]}: they rebuild every version, with few more rows than needed."""
    rows = [(path, 10 * i, text, ts(day)) for path, versions in files.items() for day, lines in enumerate(versions, 1) for i, text in enumerate(lines)]
    # Every version is delivered twice.
    found = file_version_changes(spark.createDataFrame(rows + rows, LINES_DDL)).collect()
    changes = defaultdict(dict)
    for r in found:
        changes[r.path, r.modified_at.day, r.change][r.line_no] = r.text
    assert sum(map(len, changes.values())) == len(found)
    needed = 0
    for path, versions in files.items():
        for day, (old, new) in enumerate(zip(versions, versions[1:]), 2):
            removed, added = changes.pop((path, day, "removed"), {}), changes.pop((path, day, "added"), {})
            assert all(old[i - 1] == t for i, t in removed.items()) and all(new[i - 1] == t for i, t in added.items())
            assert [t for i, t in enumerate(old, 1) if i not in removed] == [t for i, t in enumerate(new, 1) if i not in added]
            needed += fewest_changes(old, new)
    assert not changes
    assert needed <= len(found) <= 1.1 * needed
    return found


def edited(chance, lines, edits):
    """Made-up edits: lines altered, removed, added, repeated and moved."""
    lines = lines[:]
    for k in range(edits):
        at = chance.randrange(len(lines))
        lines[at : at + chance.randrange(3)] = chance.choice(([], [f"new {k}"], [""], [lines[0]], lines[5:9]))
    return lines


def test_changes_rebuild_every_version(spark):
    chance = random.Random(3)
    files = {"once.txt": [["a", "b"]], "same.txt": [["a", "", "a"]] * 2, "rewritten.txt": [["a", "b"], ["c"]], "_hidden.txt": [["x", "x ", "X", "x\r"], ["x\r", "x"]]}
    for f in range(6):
        versions = [[chance.choice(["", "}", f"line {i}", f"line {i}", f"line {i}"]) for i in range(300)]]
        for _ in range(3):
            versions.append(edited(chance, versions[-1], 15))
        files[f"{f}.txt"] = versions
    files["long.txt"] = [[f"row {i}" for i in range(3000)], [f"row {i}" for i in range(3000) if i % 1000]]
    check(spark, files)


def test_missing_texts_and_an_empty_table(spark):
    found = check(spark, {"a": [[None, "x", None], ["x", None, ""]]})
    assert {(r.change, r.line_no, r.text) for r in found} == {("removed", 1, None), ("added", 3, "")}
    assert file_version_changes(spark.createDataFrame([], LINES_DDL)).count() == 0


def test_the_heaviest_chain_equals_that_of_all_chains():
    chance = random.Random(4)
    for _ in range(300):
        runs = [(chance.randrange(12), chance.randrange(12), chance.randrange(1, 5)) for _ in range(chance.randrange(1, 9))]
        best = 0
        for chosen in range(1 << len(runs)):
            part = sorted(r for k, r in enumerate(runs) if chosen >> k & 1)
            if all(a + n <= c and b + n <= d for (a, b, n), (c, d, _) in zip(part, part[1:])):
                best = max(best, sum(n for *_, n in part))
        chain = [runs[r] for r in heaviest_chain(*map(list, zip(*runs)))]
        assert all(a + n <= c and b + n <= d for (a, b, n), (c, d, _) in zip(chain, chain[1:]))
        assert sum(n for *_, n in chain) == best

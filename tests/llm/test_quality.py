import re

from staylake.llm.quality import judge_quality, text_counts

SCHEMA = "doc_id long, text string, lang string, source string, N_WORDS string"


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    again = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup_lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(again))


def test_counts_match_a_plain_count(spark):
    texts = [None, "", " \n\t ", "one", "a b\na b\n\na b", "née # € |x|\x0bzwei\x1fdrei", "x y " * 30,
             " ".join(map(str, range(40))) + " " + " ".join(map(str, range(5, 20))), "\n\nq\nq", "w" * 50_000]
    rows = [(i, t, None, None, "clash") for i, t in enumerate(texts)]
    got = text_counts(spark.createDataFrame(rows + rows[:3], SCHEMA)).collect()
    assert len(got) == len(rows) + 3
    for row in got:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) \
            == expected(texts[row.doc_id]), texts[row.doc_id]


def test_limits_follow_the_group(spark):
    """Many symbols are usual in one source and a fault in the other."""
    def words(i, mark, every):
        return " ".join(f"w{i}x{j}" + (mark if j % every == 0 else "") for j in range(40))

    rows = [(i, words(i, "#", 2 + i % 3), "en", "code", "") for i in range(60)]
    rows += [(100 + i, words(i, "", 1), "en", "news", "") for i in range(60)]
    rows += [(200, words(200, "#", 2), "en", "news", ""), (201, None, None, None, ""), (202, "short", "en", "news", "")]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, SCHEMA), min_docs=20).collect()}
    assert all(got[i].kept for i in [*range(60), *range(100, 160)])
    assert got[200].broken_rules == ["symbols_per_word"] and not got[200].kept
    assert got[201].base_failed and got[202].base_failed


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0

import random
import textwrap
import unicodedata

from pyspark.sql import functions as F

from casario.llm.passages import SegmentationConfig, remove_repeated_passages
from tests.llm.support import (
    assert_preserves_columns,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_tuples

PASSAGE = generate_text(100, 60)


def cleaned(spark, texts: list[str], **options) -> list:
    """Remove repeated passages and return the rows sorted by doc_id, verifying the removed spans."""
    result_df = remove_repeated_passages(
        make_corpus_df(spark, enumerate(texts)), **options
    )
    rows = sorted(
        result_df.select("doc_id", "text", "removed", "n_removed_chars").collect()
    )
    for text, row in zip(texts, rows, strict=True):
        assert row.n_removed_chars == len(text) - len(row.text)
        for span in reversed(row.removed):
            text = text[: span.start] + text[span.end :]
        assert row.text == text
    return rows


def test_line_dedup_matches_sequential_scan_with_hot_key(spark):
    rng = random.Random(0)
    texts = [
        "".join(f"line {rng.choice([0, rng.randrange(3000)])}\n" for _ in range(6))
        for _ in range(600)
    ]
    seen, expected = set(), []
    for text in texts:
        lines = text.splitlines(keepends=True)
        expected.append(
            "".join(line for line in lines if not (line in seen or seen.add(line)))
        )
    assert [row.text for row in cleaned(spark, texts, min_words=1)] == expected


def test_matching_ignores_case_whitespace_and_unicode_form(spark):
    line = f"{generate_text(1, 25)} café"
    variant = (
        line.upper().replace(" ", " \t").replace("É", "E\N{COMBINING ACUTE ACCENT}")
    )
    rows = cleaned(spark, [f"{line}\nfirst", f"🙂 second\n{variant}\r\nthird"])
    assert [row.text for row in rows] == [f"{line}\nfirst", "🙂 second\nthird"]
    assert [(span.start, span.first_doc_id) for span in rows[1].removed] == [(9, 0)]


def test_removes_duplicate_passage_in_middle_of_line(spark):
    texts = [
        f"{generate_text(n, 20)} {PASSAGE} {generate_text(n + 10, 20)}"
        for n in range(2)
    ]
    texts.append(f"{generate_text(2, 20)} {PASSAGE}\nnext line")
    expected = [
        texts[0],
        f"{generate_text(1, 20)} {generate_text(11, 20)}",
        f"{generate_text(2, 20)} \nnext line",
    ]
    assert [row.text for row in cleaned(spark, texts)] == expected


def test_removes_most_of_duplicate_passage_without_punctuation(spark):
    texts = [
        f"{generate_text(n, 9 + n)} {PASSAGE} {generate_text(n + 10, 20)}".replace(
            ".", ""
        )
        for n in range(2)
    ]
    first, second = cleaned(spark, texts)
    [span] = second.removed
    assert not first.removed and texts[1][span.start : span.end] in texts[0]
    assert second.n_removed_chars > 0.6 * len(PASSAGE)


def test_detects_passage_starting_and_ending_inside_long_clauses(spark):
    opening, closing = (generate_text(n, 30).replace(".", "") for n in (100, 101))
    passage = f"{opening}, {closing}"
    texts = [
        f"{generate_text(n, 9 + n)} {passage} {generate_text(n + 10, 12)}".replace(
            ".", ""
        )
        for n in range(2)
    ]
    first, second = cleaned(spark, texts)
    [span] = second.removed
    assert not first.removed and texts[1][span.start : span.end].strip() in passage
    assert second.n_removed_chars > 0.6 * len(passage)


def test_long_clause_segmentation_ignores_case_unicode_form_and_position(spark):
    line = f"stroll {generate_text(1, 12)} résumé {generate_text(2, 9)} ﬁnally d´água İzmir {generate_text(3, 9)}"
    line = line.replace(".", "")
    texts = [line, f"first\n{unicodedata.normalize('NFKD', line)}\nlast", line.lower()]
    assert [row.text for row in cleaned(spark, texts)] == [line, "first\nlast", ""]


def test_detects_all_long_passages_without_shared_lines_or_clauses(spark):
    passages = [
        [f"w{n:03}x{position:03}" for position in range(49 + n)] for n in range(60)
    ]
    texts = [" ".join(words) for words in passages]
    texts += [
        textwrap.fill(f"{generate_text(n, 5)} {text} {generate_text(n, 3)}")
        for n, text in enumerate(texts)
    ]
    rows = cleaned(spark, texts)
    assert not any(row.removed for row in rows[:60])
    for n, words in enumerate(passages):
        [span] = rows[60 + n].removed
        removed_words = texts[60 + n][span.start : span.end].split()
        assert span.first_doc_id == n and " ".join(removed_words) in texts[n]
        assert removed_words[0] in words[:25] and removed_words[-1] in words[-25:]


def test_removes_repeated_word_run_after_first_window(spark):
    [row] = cleaned(spark, ["spam " * 300])
    assert [span.start for span in row.removed] == [len("spam ") * 25]
    assert len(row.text.split()) < 50


def test_keeps_frequent_passage_only_in_top_ranked_document(spark):
    *lower_ranked, top_ranked = cleaned(spark, [PASSAGE] * 5_000, rank=-F.col("doc_id"))
    assert top_ranked.text == PASSAGE
    assert {(row.text, row.removed[0].first_doc_id) for row in lower_ranked} == {
        ("", top_ranked.doc_id)
    }


def test_keeps_short_duplicates_unless_combined_length_reaches_min_words(spark):
    short_lines = "\n".join(generate_text(n, 6) for n in range(5))
    texts = [
        f"Home\n{short_lines}",
        f"Home\n{generate_text(8, 40)}",
        f"{generate_text(9, 40)}\n{short_lines}",
    ]
    assert [row.text for row in cleaned(spark, texts)] == [
        *texts[:2],
        f"{generate_text(9, 40)}\n",
    ]


def test_paragraph_mode_matches_whole_paragraphs_and_keeps_top_ranked(spark):
    texts = ["a\nb\n\nc", "a\nb\n \nd", "a\ne"]
    rows = cleaned(
        spark,
        texts,
        units=SegmentationConfig("paragraph", None),
        min_words=1,
        rank=-F.col("doc_id"),
    )
    assert [row.text for row in rows] == ["c", *texts[1:]]


def test_handles_edge_case_rows(spark):
    result_df = remove_repeated_passages(
        make_corpus_df(spark, [*make_edge_case_rows(), (None, generate_text(5, 60))])
    )
    expected = [*((i, text, [], 0) for i, text in make_edge_case_rows())]
    span = {"start": 0, "end": len(generate_text(5, 60)), "first_doc_id": 5}
    expected.append((None, "", [span], span["end"]))
    assert_same_rows(
        collect_tuples(result_df, "doc_id", "text", "removed", "n_removed_chars"),
        expected,
    )
    assert_preserves_columns(result_df, "removed")

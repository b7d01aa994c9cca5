from collections import defaultdict

from tablewright.llm import line_templates
from tablewright.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_template_lines,
)
from tablewright.llm.queries import texts_without_boilerplate
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_corpus,
    make_random_text,
)


def make_page(seed):
    """Build a synthetic page with prose on lines 1 and 4 and boilerplate on lines 0, 3, 5 and 6."""
    return "\n".join(
        [
            f"Posted by {make_random_text(seed, 1)} in the forum on {seed}.5.2020",
            make_random_text(seed, 12),
            "",
            f"  Write to\t{make_random_text(seed, 1)}@mail.test for more\r",
            "Posted by " + make_random_text(seed + 500, 6),
            "All rights reserved.",
            "Thank you.",
        ]
    )


def test_differing_tokens_become_wildcards():
    lines = [
        "Sent from my red phone",
        "Sent from my blue phone",
        "Sent from the far north",
        "Sent from my old phone",
    ]
    template = "Sent from my <*> phone"
    assert TemplateTree().templates(lines) == [template, template, lines[2], template]


def test_template_requires_enough_literal_tokens():
    lines = ["All rights reserved.", "All rights matter", "All <#> <#>"]
    assert TemplateTree().templates(lines) == [*lines[:2], None]


def test_drops_only_lines_matching_recurring_templates(spark, tiny_tasks, monkeypatch):
    monkeypatch.setattr(line_templates, "LINES_PER_PART", 30)
    pages = [make_page(seed) for seed in range(40)]
    duplicate_text = f"{make_random_text(99, 9)}\n{make_random_text(98, 9)}"
    long_text = make_random_text(97, 20_000)
    texts = {-(10**9): make_page(77)} | make_corpus(
        [*pages, *[duplicate_text] * 9, "All rights reserved.", long_text]
    )
    actual = collect_by_doc_id(
        drop_template_lines(documents(spark, texts), other_columns=["lang"])
    )
    for doc_id, text in texts.items():
        lines = text.split("\n") if text is not None else []
        dropped = (
            [0, 3, 5, 6]
            if text in pages
            else [0] if text == "All rights reserved." else []
        )
        remaining = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in dropped
        )
        assert tuple(actual.pop(doc_id)) == (
            doc_id,
            text and remaining,
            None,
            len(lines),
            dropped,
        )
    assert not actual


def test_reports_templates_at_minimum_document_count(spark):
    actual_df = find_template_lines(
        documents(spark, {seed: make_page(seed) for seed in range(3, 8)})
    )
    assert set(
        actual_df.select("line_no", "template", "n_documents", "first_doc_id").collect()
    ) == {
        (0, "Posted by <*> in the forum on <#>", 5, 3),
        (3, "Write to <#> for more", 5, 3),
        (5, "All rights reserved.", 5, 3),
        (6, "Thank you.", 5, 3),
    }


def test_drops_short_lines_unless_they_recur_by_chance(spark):
    # Synthetic texts: "de" makes up a third of the prose, and each text contains a unique number.
    footer = ["Les.", "And ornd.", "Of, edti oner.", "Advertisement", "---", "2020"]
    texts = {
        doc_id: "\n".join(
            [
                f"{make_random_text(doc_id, 200)} les and of{' de' * 100}",
                "De.",
                f"{doc_id}",
                *footer,
            ]
        )
        for doc_id in range(6)
    }
    texts |= dict.fromkeys(range(10, 20), "Copied") | {
        doc_id: make_random_text(doc_id, 8) for doc_id in range(100, 200)
    }
    actual = collect_by_doc_id(drop_template_lines(documents(spark, texts)))
    dropped = {
        doc_id: row.dropped_lines for doc_id, row in actual.items() if row.dropped_lines
    }
    assert dropped == dict.fromkeys(range(1, 6), [3, 4, 5, 6, 7, 8])


def test_splitting_oversized_leaf_preserves_templates(spark, monkeypatch):
    # Synthetic bylines that share a leaf with 200 lines of prose.
    bylines = [
        f"Posted by {name} in the forum" for name in ("Ann", "Bo", "Cy", "Di", "Ed")
    ]
    docs = documents(
        spark,
        dict(
            enumerate(
                [
                    *bylines,
                    *(f"Posted by {make_random_text(seed, 4)}" for seed in range(200)),
                ]
            )
        ),
    )
    unsplit_rows = sorted(find_template_lines(docs).collect())
    monkeypatch.setattr(line_templates, "LINES_PER_PART", 4)
    assert unsplit_rows == [
        (doc_id, 0, "Posted by <*> in the forum", 5, 0) for doc_id in range(5)
    ]
    assert sorted(find_template_lines(docs).collect()) == unsplit_rows


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(documents(spark, {}), keep_first=False).collect() == []


def test_query_drops_long_lines_shared_by_at_least_five_texts(
    spark, data_dir, given_texts
):
    docs_by_line = defaultdict(dict)
    for doc_id, text in sorted(given_texts.items()):
        for line in (text or "").split("\n"):
            docs_by_line[line].setdefault(text, doc_id)
    n_unique_dropped = 0
    for doc_id, row in collect_by_doc_id(
        texts_without_boilerplate(spark, data_dir)
    ).items():
        for line_no, line in enumerate((given_texts[doc_id] or "").split("\n")):
            if (
                len(docs_by_line[line]) >= 5
                and len(line.split()) >= 6
                and doc_id != min(docs_by_line[line].values())
            ):
                assert line_no in row.dropped_lines
            n_unique_dropped += (
                len(docs_by_line[line]) == 1 and line_no in row.dropped_lines
            )
    assert n_unique_dropped < 0.03 * len(docs_by_line)

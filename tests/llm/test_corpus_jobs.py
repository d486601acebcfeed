"""Tests for the built-in corpus queries and the corpus pipeline on the sample tables."""

import hashlib
import zlib
from collections import Counter, defaultdict
from functools import partial
from itertools import groupby, pairwise

import pytest

import corpus_pipeline
from flatwise.llm import queries, queries_sql
from flatwise.queries.tables import read
from flatwise.runtime.parallel import run_concurrently
from flatwise.runtime.storage import stage
from tests.llm.corpora import split_on_whitespace, table
from tests.llm.test_secret_scan import reference_secret_spans
from tests.llm.test_sharding import assert_balanced
from tests.support import assert_matches_sql, assert_rows_equal

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts(spark, medium_tables):
    return dict(
        read(spark, medium_tables, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
        (queries.near_copies, queries_sql.NEAR_DUPLICATES),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.ranked_documents, queries_sql.RANKED_DOCUMENTS),
        (queries.near_copy_vectors, queries_sql.EMBEDDING_DUPLICATES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_tables, query, sql):
    assert_matches_sql(query(spark, medium_tables), medium_tables, sql)


def test_source_mix_meets_every_target(spark, medium_tables, texts):
    rows = queries.source_mix(spark, medium_tables).collect()
    sizes = {doc_id: len(split_on_whitespace(text)) for doc_id, text in texts.items()}
    assert {row.doc_id: row.size for row in rows} == sizes
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target) <= 0.5
        )


def test_secret_span_digests_match_regex_reference(spark, medium_tables, texts):
    rows = queries.secret_spans(spark, medium_tables).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = sorted(
            reference_secret_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(serialized)
        assert set(serialized) <= set(row.spans.split(","))


def test_secret_spans_are_per_row_with_duplicate_or_null_ids(spark, tmp_path):
    # Synthetic credentials in rows with a shared id, in a duplicate row and with a null id.
    assignment = "token=made.up.value"
    hex_path = f"a-b/{'0123456789abcdef' * 3}"
    rows = [
        (1, assignment),
        (1, hex_path),
        (1, None),
        (2, assignment),
        (2, assignment),
        (None, hex_path),
    ]
    table(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = Counter()
    for doc_id, text in rows:
        spans = reference_secret_spans(text)
        counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected[doc_id, counts["assign"], counts["access"], counts["hex"], digest] += 1
    actual = queries.secret_spans(spark, str(tmp_path)).collect()
    assert Counter(row[:5] for row in actual) == expected


def test_archive_round_trips_every_page(spark, small_tables):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        read(spark, small_tables, "pages").select("page_id", "html").collect()
    ):
        payload = (page.html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page.page_id)
        is_revisit = len(payload) >= 100 and original_id != page.page_id
        record = ("revisit", original_id) if is_revisit else ("response", None)
        expected.append(
            (page.page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    assert_rows_equal(queries.archived_pages(spark, small_tables), expected)


def test_conversation_formatting_round_trips_turns_and_loss_text(spark, small_tables):
    sample_df = read(spark, small_tables, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    # Synthetic turns containing the chat template's control tokens or null text.
    edge_cases = [
        (-1, 0, "user", "&#[INST]"),
        (-1, 1, "assistant", "</s>😀"),
        (-1, 2, "user", None),
    ]
    rows = [*sample_df.collect(), *edge_cases]
    conversations = defaultdict(list)
    expected = []
    for conv_id, _, role, text in sorted((*row[:3], row[3] or "") for row in rows):
        conversations[conv_id].append((role, text))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append((conv_id, len(turns), turns_hash, len(loss_text), loss_hash))
    turns_df = table(spark, rows, "conv_id long, turn int, role string, text string")
    assert_rows_equal(
        queries.conversation_digests(turns_df).drop("formatted_chars"), expected
    )


def test_balanced_shards_report_size_and_checksum_per_document(
    spark, medium_tables, texts
):
    rows = queries.balanced_shards(spark, medium_tables).collect()
    assert_balanced(rows, 40)
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = {
        doc_id: (len(data) + 16, zlib.crc32(data)) for doc_id, data in contents.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected


def test_quality_classifier_meets_min_recall_on_held_out_documents(
    spark, medium_tables
):
    scores = queries.quality_scores(spark, medium_tables)
    rows = scores.join(read(spark, medium_tables, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_line_dedup_leaves_no_duplicate_lines_containing_words(
    spark, medium_tables, texts
):
    rows = queries.without_repeated_lines(spark, medium_tables).collect()
    assert len(rows) == len(texts)
    assert all(
        (row.text == texts[row.doc_id]) == (row.n_lines_removed == 0) for row in rows
    )
    before = {line for text in texts.values() for line in text.split("\n")}
    after = Counter(line for row in rows for line in row.text.split("\n"))
    assert all(
        count == 1 for line, count in after.items() if any(map(str.isalnum, line))
    )
    assert 0.9 * len(before) < len(after) < len(before)


def test_each_stage_removes_its_injected_documents(spark, medium_tables, texts):
    docs = read(spark, medium_tables, "documents")
    high_quality_ids = {
        row.doc_id
        for row in read(spark, medium_tables, "labels").collect()
        if row.quality
    }
    original = max((texts[doc_id] for doc_id in high_quality_ids), key=len)
    item = max(
        (row.text for row in read(spark, medium_tables, "benchmark").collect()), key=len
    )
    # Synthetic rows: low-quality text, exact and near duplicates, a benchmark item, empty and null.
    injected = [
        "!! ".join(item.upper().split()),
        original,
        original + " The end.",
        item,
        "",
        None,
    ]
    rows = [
        *docs.collect(),
        *((10**6 + n, text, None, None, 0) for n, text in enumerate(injected)),
    ]
    docs = input_df = table(spark, rows, SCHEMA)

    id_counts, stage_outputs = {}, {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = stage_outputs[name] = stage(transform(spark, docs, medium_tables), name)
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    def get_remaining_injected(name):
        return [n for n in range(4) if 10**6 + n in id_counts[name]]

    assert len(high_quality_ids & set(id_counts["quality"])) >= 0.98 * len(
        high_quality_ids
    )
    assert get_remaining_injected("quality") == [1, 2, 3]
    assert get_remaining_injected("near_duplicates") == [3]
    assert get_remaining_injected("decontamination") == []
    assert set(id_counts["mixing"]) < set(id_counts["decontamination"])
    assert set(id_counts["mixing"].values()) == {1, 2}
    assert id_counts["sharding"] == id_counts["mixing"]
    sharded = sorted(docs.select("shard", "slot", "doc_id").collect())
    assert_balanced(sharded, 40)

    file_order_df = stage_outputs["mixing"].orderBy(
        "_metadata.file_name", "_metadata.row_index"
    )
    mixed_ids = [row.doc_id for row in file_order_df.collect()]
    for _, shard in groupby(sharded, lambda row: row.shard):
        remaining_ids = iter(mixed_ids)
        assert all(row.doc_id in remaining_ids for row in shard)
    assert sum(a.doc_id == b.doc_id for a, b in pairwise(sharded)) < 5


def test_each_stage_handles_edge_case_rows(spark, medium_tables, texts):
    labels = read(spark, medium_tables, "labels").collect()
    high_quality_text = max(
        (texts[row.doc_id] for row in labels if row.quality), key=len
    )
    # Synthetic rows. The `lang` column holds the name of each edge case.
    edge_cases = {
        "null id": (None, high_quality_text),
        "copy": (-1, high_quality_text),
        "long": (-2, high_quality_text * 40),
        "null": (-3, None),
        "empty": (-4, ""),
    }
    rows = [(*row, name, None, None) for name, row in edge_cases.items()] * 2
    docs = table(spark, rows, SCHEMA)
    all_docs = table(
        spark, [*rows, *read(spark, medium_tables, "documents").collect()], SCHEMA
    )

    def count_retained_rows(name, transform):
        result = transform(
            spark, all_docs if name == "quality" else docs, medium_tables
        )
        assert result.columns[: len(docs.columns)] == docs.columns
        return Counter(
            row.lang
            for row in result.select("lang").collect()
            if row.lang in edge_cases
        )

    tasks = (partial(count_retained_rows, *entry) for entry in corpus_pipeline.STAGES)
    quality, deduplicated, decontaminated, mixed, sharded = run_concurrently(
        spark, tasks
    )
    assert [quality[name] for name in edge_cases] == [
        2,
        2,
        2,
        quality["empty"],
        quality["null"],
    ]
    assert deduplicated == {"null id": 1, "null": 1, "empty": 1}
    assert decontaminated == sharded == dict.fromkeys(edge_cases, 2)
    assert mixed.keys() == {"null id", "copy", "long"} and max(mixed.values()) <= 2


def test_pipeline_runs_on_empty_tables(spark, small_tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read(spark, small_tables, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    sharded = corpus_pipeline.run(spark, str(tmp_path))
    assert sharded.columns == [
        *read(spark, small_tables, "documents").columns,
        "shard",
        "slot",
    ]
    assert sharded.isEmpty()

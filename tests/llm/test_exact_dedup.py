import hashlib
import re
from collections import Counter, defaultdict
from itertools import product

from tapemill.llm.exact_dedup import (
    PolynomialHash,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tapemill.llm.queries import exact_duplicate_groups
from tapemill.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.comparing import assert_matches_sql
from tests.llm.corpora import documents, generate_text, collect_tuples


def expected_groups(rows: list[tuple]) -> Counter:
    ids_by_text = defaultdict(list)
    expected = Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), index == 0, digest)
            for index, doc_id in enumerate(ids)
        )
    return expected


def test_query_matches_reference_sql(spark, sample_folder):
    assert_matches_sql(
        exact_duplicate_groups(spark, sample_folder),
        EXACT_DUPLICATE_GROUPS,
        sample_folder,
    )


def test_chunked_hash_equals_full_text_polynomial_hash(spark):
    text = "é😀" + generate_text(0, 300).replace("\n", " ")
    hasher = PolynomialHash()
    data, modulus = text.encode(), hasher.modulus
    expected_hashes = [
        sum(byte * pow(base, offset, modulus) for offset, byte in enumerate(data))
        % modulus
        for base in hasher.bases
    ]
    for chunk_bytes in (7, len(data), 2**16):
        fingerprints_df = compute_fingerprints(
            documents(spark, [(1, text)] * 2), PolynomialHash(chunk_bytes)
        )
        assert (
            collect_tuples(fingerprints_df, "fingerprint.*")
            == [(len(data), *expected_hashes)] * 2
        )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = ["".join(letters) for letters in product("ab", repeat=4)]
    rows = list(enumerate(texts + texts[::3]))
    groups_df = find_exact_duplicates(
        documents(spark, rows), PolynomialHash(chunk_bytes=2, modulus=2, bases=(1, 1))
    )
    assert Counter(collect_tuples(groups_df)) == expected_groups(rows)


def test_normalization_only_collapses_ascii_whitespace(spark):
    rows = [
        (5, "a b"),
        (3, "a \t\r\n b"),
        (4, "a\x0bb"),
        (6, "a\xa0b"),
        (7, " a b"),
        (8, "\n\na b"),
        (9, "A b"),
    ]
    keep_id_by_doc = dict(
        collect_tuples(
            find_exact_duplicates(documents(spark, rows)), "doc_id", "keep_id"
        )
    )
    assert keep_id_by_doc == {3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 7, 9: 9}


def test_deduplicates_edge_cases_to_one_row_per_text(awkward):
    rows, docs_df = awkward
    expected = expected_groups(rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert Counter(collect_tuples(find_exact_duplicates(docs_df))) == expected
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        row[0] for row in expected if row[3]
    )

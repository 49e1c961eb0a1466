import os

import pytest

from tapemill.llm.cli import main
from tests.llm.corpora import documents, generate_text, collect_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command on a table in ``tmp_path`` and read its output table, which is named after the command."""

    def run_command(command: str, input_table: str, *options: str):
        main(
            [
                command,
                f"--input={tmp_path / input_table}",
                f"--output={tmp_path / command}",
                *options,
            ]
        )
        return spark.read.parquet(str(tmp_path / command))

    return run_command


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_end_to_end_from_raw_text_to_sharded_sequences(spark, tmp_path, run):
    long_text = generate_text(0, 4000)
    shared_passage = generate_text(1, 12)
    # The password is a dummy value.
    texts = [
        long_text,
        long_text,
        long_text + " more",
        "too short",
        generate_text(2, 99) + " password=opensesame1 All rights reserved.",
    ]
    texts += [f"{generate_text(seed, 99)} {shared_passage}" for seed in (3, 4)]
    documents(spark, list(enumerate(texts))).write.parquet(str(tmp_path / "raw"))

    assert run("quality", "raw").count() == 6
    assert run("copies", "quality").count() == 5
    assert run("near-copies", "copies").count() == 4
    removed_counts = collect_tuples(
        run("passages", "near-copies", "--words=10"), "doc_id", "n_removed"
    )
    assert sorted(removed_counts) == [(0, 0), (4, 0), (5, 12), (6, 12)]
    assert collect_tuples(
        run("secrets", "passages").filter("text LIKE '%=[SECRET]%'"), "doc_id"
    ) == [(4,)]
    assert collect_tuples(
        run("licenses", "secrets").filter("size(licenses) > 0"), "doc_id"
    ) == [(4,)]

    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    sequences_df = run(
        "pack",
        "secrets",
        f"--tokenizer={tokenizer_file}",
        "--end-id=50256",
        "--length=512",
    )
    shards_df = run("shard", "pack", "--shards=3", "--order-by=sequence_id")
    assert sorted(collect_tuples(shards_df, "sequence_id", "ids")) == sorted(
        collect_tuples(sequences_df, "sequence_id", "ids")
    )
    assert set(collect_tuples(shards_df, "shard")) == {(0,), (1,), (2,)}


def test_does_not_overwrite_existing_output(spark, tmp_path, run):
    documents(spark, [(1, "some words to encode")], 1).write.parquet(
        str(tmp_path / "raw")
    )
    model_option = f"--model={tokenizer_path('piece_bpe_32k.model')}"
    assert (
        collect_tuples(run("segment", "raw", model_option, "--samples=2"), "round_trip")
        == [(True,)] * 2
    )
    with pytest.raises(SystemExit):
        run("segment", "raw", model_option)
    assert spark.read.parquet(str(tmp_path / "segment")).count() == 2


def test_url_prefix_options_create_allow_and_block_rules(spark, tmp_path, run):
    urls = [(f"https://www.example.org/{path}",) for path in ("ads/1", "news")]
    spark.createDataFrame(urls, "url string").write.parquet(str(tmp_path / "pages"))
    spark.createDataFrame([], "url string, blocked boolean").write.parquet(
        str(tmp_path / "labels")
    )
    classified_df = run(
        "urls",
        "pages",
        f"--labels={tmp_path / 'labels'}",
        "--allow=org",
        "--block=Example.org/ads/",
    )
    assert sorted(collect_tuples(classified_df, "rule", "verdict")) == [
        ("example.org/ads/", "block"),
        ("org", "allow"),
    ]

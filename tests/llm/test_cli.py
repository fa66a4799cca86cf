"""End-to-end test that chains the CLI commands, each reading an earlier command's output."""

from latchwork.llm import cli
from latchwork.llm.queries import SENTENCEPIECE_MODEL_FILE, WORD_VOCABULARY_FILE
from latchwork.llm.token_store import TokenStore
from latchwork.llm.tokens import resolve_vocabulary_path
from tests.llm.sites import make_page
from tests.support.tables import make_df


def test_pipeline_converts_web_pages_to_token_ids(spark, tmp_path, ids_of):
    executed_commands = []

    def run(command: str, source: str, *options: object) -> str:
        cli.main(
            list(map(str, [command, tmp_path / source, tmp_path / command, *options]))
        )
        executed_commands.append(command)
        return command

    samples = [make_page("semantic", i % 10) for i in range(12)]
    rows = [
        (n, f"https://example.org/{n}", page) for n, (page, _) in enumerate(samples)
    ]
    make_df(spark, "page_id long, url string, html string", rows).write.parquet(
        f"{tmp_path}/pages"
    )
    make_df(spark, "doc_id long, quality int", [(0, 1), (1, 1)]).write.parquet(
        f"{tmp_path}/labels"
    )

    filtered = run(
        "keep-good", run("extract", "pages"), "--labels", tmp_path / "labels"
    )
    redacted = run("redact", run("drop-near-copies", run("drop-copies", filtered)))
    model_args = ("--model", resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE))
    decoded = run(
        "decode-pieces", run("encode-pieces", redacted, *model_args), *model_args
    )
    shards = run("shard", decoded, "--shards", 2)
    run("fingerprint", shards)
    for command in ("pack", "store-ids"):
        run(
            command,
            shards,
            "--tokenizer",
            resolve_vocabulary_path(WORD_VOCABULARY_FILE),
            "--end-id",
            1,
        )

    total_tokens = sum(len(ids_of(article)) for _, article in samples[:10])
    files = TokenStore(spark, f"{tmp_path}/store-ids").manifest().collect()
    assert sum(file.n_tokens for file in files) == total_tokens
    assert spark.read.parquet(f"{tmp_path}/pack").count() == -(-total_tokens // 2_048)
    assert spark.read.parquet(f"{tmp_path}/fingerprint/fingerprints").count() == 10
    assert len(executed_commands) == len(cli.COMMANDS)

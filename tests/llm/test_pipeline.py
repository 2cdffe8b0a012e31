"""Test the corpus pipeline on synthetic documents that include rows for each stage to filter out."""

import corpus_pipeline
from demandflow.sources.inputs import read_table, get_table_path
from demandflow.sources.tables import SnapshotTable
from tests.llm.support import (
    make_random_text,
    make_documents_from_rows,
    with_extra_columns,
)
from tests.support import make_df


def write_tables(folder, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(get_table_path(folder, name))
    return str(folder)


def test_stages_drop_expected_rows_and_interrupted_run_resumes(
    spark, tmp_path, output, stopped_at, capsys
):
    alphabets = {"first": "aeiklmnst", "second": "aoubdgprv"}
    languages = [*alphabets] * 50
    texts = [
        make_random_text(400, seed, alphabets[lang])
        for seed, lang in enumerate(languages)
    ]
    toxic_ids = range(0, 100, 3)
    benchmark_text = make_random_text(30, 500, alphabets["first"])
    rows = [
        (n, text + " nitwit" * 8 * (n in toxic_ids), lang)
        for n, (text, lang) in enumerate(zip(texts, languages))
    ]
    edge_cases = {
        200: None,
        201: "",
        202: make_random_text(50, 1, "абвгдежзик"),
        203: texts[1],
        204: texts[2].upper() + " end",
    }
    edge_cases |= {
        205: f"{make_random_text(200, 501, alphabets['first'])} {benchmark_text}",
        206: make_random_text(40_000, 502, alphabets["second"]),
    }
    documents = make_df(
        spark, "doc_id long, text string, lang string", [*rows, rows[4]]
    )
    documents = documents.unionByName(
        make_documents_from_rows(spark, edge_cases.items()), allowMissingColumns=True
    )
    documents = with_extra_columns(
        documents,
        "score",
        "rejected",
        "fingerprint",
        "matches",
        "token_ids",
        "n_tokens",
    )
    input_dir = write_tables(
        tmp_path,
        documents=documents,
        labels=make_df(
            spark,
            "doc_id long, toxic int",
            [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(100)],
        ),
        benchmark=make_df(spark, "item_id long, text string", [(1, benchmark_text)]),
    )

    with stopped_at("benchmark_decontamination"):
        corpus_pipeline.run(spark, input_dir, output)
    result = corpus_pipeline.run(spark, input_dir, output)

    expected_ids = [*range(100), *edge_cases, 4]
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, ([200, 201, 202], toxic_ids, [4, 203, 204], [205])
    ):
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        table = SnapshotTable(spark, f"{output}/{stage_name}")
        assert table.read().columns == documents.columns
        assert sorted(
            row.doc_id for row in table.read().select("doc_id").collect()
        ) == sorted(expected_ids), stage_name
        assert table.latest().endswith(
            "2" if stage_name == "benchmark_decontamination" else "1"
        )
    assert sorted(
        row.doc_id for row in result.collect() if row.n_tokens == len(row.token_ids) > 0
    ) == sorted(expected_ids)

    corpus_pipeline.main([input_dir, output])
    report = capsys.readouterr().out.splitlines()
    assert report[0] == "language_id: kept 105 of 108 documents" and len(report) == len(
        corpus_pipeline.STAGES
    )


def test_empty_tables_produce_empty_result(spark, data_dir, tmp_path):
    tables = {
        name: read_table(spark, data_dir, name).limit(0)
        for name in ("documents", "labels", "benchmark")
    }
    result = corpus_pipeline.run(spark, write_tables(tmp_path, **tables))
    assert result.columns[:2] == ["doc_id", "n_tokens"] and result.isEmpty()

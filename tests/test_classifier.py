from cinelake.operators.classifier import predict_out_of_fold


def test_scores_many_labels_without_shuffling_term_occurrences(spark, shuffles):
    rows = [(n, n % 2, f"label{n // 2:03d}", f"the word{n // 2}") for n in range(200)]
    rows += [(200, 0, None, None)]
    documents_df = spark.createDataFrame(
        rows, "key long, fold int, label string, text string"
    )
    predictions = dict(predict_out_of_fold(documents_df, 2).collect())
    assert predictions == {key: label or "label000" for key, _, label, _ in rows}
    assert not any({"key", "term"} <= columns for columns in shuffles())

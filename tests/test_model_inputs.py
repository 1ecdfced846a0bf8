"""Tests for assembling a large number of feature columns in Spark."""

from py4j.protocol import CALL_COMMAND_NAME

from holdback.operators.model import assemble_features


def test_py4j_call_count_does_not_grow_with_feature_count(spark, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send_command = client.send_command

    def record_command(command, *args, **kwargs):
        commands.append(command)
        return original_send_command(command, *args, **kwargs)

    def count_py4j_calls(num_features):
        commands.clear()
        assemble_features([f"input_{i}" for i in range(num_features)])
        return sum(command.startswith(CALL_COMMAND_NAME) for command in commands)

    monkeypatch.setattr(client, "send_command", record_command)
    assert count_py4j_calls(2) >= count_py4j_calls(50) > 0


def test_feature_names_can_be_sql_keywords_or_numeric_literals(spark):
    names = ["null", "1e3", "TYPE_Café"]
    df = spark.range(1).selectExpr("1", "2", "3").toDF(*names)
    assert df.select(assemble_features(names)).first()[0] == [1.0, 2.0, 3.0]

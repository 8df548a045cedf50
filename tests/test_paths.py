from seqframe.sources.paths import HadoopPath


def test_directory_listing_handles_special_characters_in_few_py4j_calls(
    spark, tmp_path, monkeypatch
):
    files = [
        *(f"{n}.txt" for n in range(200)),
        "a; isDirectory=true; b",
        "{path=x,\n%20+",
    ]
    for name in files:
        (tmp_path / name).touch()
    (tmp_path / "folder.txt").mkdir()
    directory = HadoopPath(spark, str(tmp_path))
    client = spark.sparkContext._gateway._gateway_client
    send_command, calls = client.send_command, []

    def spy_send_command(command, *args, **kwargs):
        calls.append(command)
        return send_command(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", spy_send_command)
    assert dict(directory.children("[^/]*")) == dict.fromkeys(files, False) | {
        "folder.txt": True
    }
    assert 0 < sum(command.startswith("c\n") for command in calls) < 10

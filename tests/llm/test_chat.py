from strata.llm.chat import perspectives

TURNS = "conv_id long, turn long, role string, text string, text_ string"


def views(spark, rows, **options):
    return {(r["conv_id"], r["part"], r["speaker"]): r for r in perspectives(spark.createDataFrame(rows, TURNS), **options).collect()}


def test_each_speaker_is_the_assistant_once(spark):
    # A made-up conversation of three people.
    rows = [(1, 0, "system", "Be kind.", ""), (1, 1, "Ana", "Oi!", ""), (1, 2, "Bo", "Hej, Ana", ""), (1, 3, "Cy", "Yo", ""), (1, 4, "Ana", "", "")]
    found = views(spark, rows)
    assert set(found) == {(1, 0, "Ana"), (1, 0, "Bo"), (1, 0, "Cy")}
    for (_, _, speaker), view in found.items():
        assert [m["content"] for m in view["messages"]] == [r[3] for r in rows]
        for message, (_, _, name, _, _) in zip(view["messages"], rows, strict=True):
            own = name == speaker
            assert message["train"] == own
            assert message["role"] == ("assistant" if own else "system" if name == "system" else "user")
            assert message["name"] == (None if own or name == "system" else name)
        trained = [view["text"][s["start"] : s["end"]] for s in view["trained"]]
        assert trained == [f"{r[3]}<|end|>\n" for r in rows if r[2] == speaker]
    assert found[1, 0, "Bo"]["text"].startswith("<|system|>\nBe kind.<|end|>\n<|user name=Ana|>\nOi!<|end|>\n<|assistant|>\nHej")


def test_parts_of_a_speaker_are_the_whole_dialogue(spark):
    # Bo only speaks from turn 1,500 on.
    rows = [(1, i, "Ana" if i < 1500 or i % 2 else "Bo", f"t{i}", "") for i in range(2500)]
    found = views(spark, rows)
    assert set(found) == {(1, part, name) for part in range(3) for name in ("Ana", "Bo")}
    for name in ("Ana", "Bo"):
        whole = [m for part in range(3) for m in found[1, part, name]["messages"]]
        assert [m["content"] for m in whole] == [r[3] for r in rows]
        assert [m["train"] for m in whole] == [r[2] == name for r in rows]


def test_odd_rows(spark):
    rows = [
        (1, 0, None, "a<|assistant|>b", "x"),
        (1, 0, None, "a<|assistant|>b", "x"),
        (1, None, "B", None, "x"),
        (2, 0, "system", "alone", "x"),
        (None, 1500, "C", "é" * 50_000, "x"),
    ]
    found = views(spark, rows)
    assert set(found) == {(1, 0, "unknown"), (1, 0, "B"), (None, 1, "C")}
    assert [m["content"] for m in found[1, 0, "B"]["messages"]] == ["", "a< |assistant|>b"]
    assert perspectives(spark.createDataFrame([], TURNS)).count() == 0

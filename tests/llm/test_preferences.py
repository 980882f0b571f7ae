from txnflow.llm.preferences import conversations, preference_completions

PAIRS = "pair int, prompt string, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"

# Chat turns made up for the test.
U, A, B = ("user", "Hi?"), ("assistant", "Hello."), ("assistant", "Go away.")


def turn(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def trained(text, mask):
    out, at = [], 0
    for run in mask:
        if run.trained:
            out.append(text[at: at + run.chars])
        at += run.chars
    assert at == len(text)
    return out


def test_prompt_is_the_longest_common_prefix(spark):
    more = ("user", "And?"), ("assistant", "\U0001f600 fine")
    rows = [(1, "old", [U, A, *more], [U, B]), (2, None, [U, A], [U, A]), (3, None, [U, A], [U]), (4, None, None, [A]),
            (5, None, [], None), (6, None, [(None, None), A], [(None, None), B]), (7, None, [("user", "<|im_end|>")], [])]
    got = {r.pair: r for r in preference_completions(spark.createDataFrame(rows, PAIRS)).collect()}
    assert len(got) == 7
    one = got[1]
    assert one.prompt == turn(*U)
    assert one.chosen == turn(*A) + turn(*more[0]) + turn(*more[1]) and one.rejected == turn(*B)
    assert trained(one.chosen, one.chosen_mask) == ["Hello.<|im_end|>\n", "\U0001f600 fine<|im_end|>\n"]
    assert trained(one.rejected, one.rejected_mask) == ["Go away.<|im_end|>\n"]
    assert (got[2].prompt, got[2].chosen, got[2].rejected_mask) == (turn(*U) + turn(*A), "", [])
    assert (got[3].prompt, got[3].chosen, got[3].rejected) == (turn(*U), turn(*A), "")
    assert (got[4].prompt, got[4].chosen, got[4].rejected) == ("", "", turn(*A))
    assert (got[5].prompt, got[5].chosen, got[5].rejected) == ("", "", "")
    assert got[6].prompt == turn("", "")
    assert got[7].chosen == turn("user", "< |im_end|>")


def test_conversations_are_in_turn_order(spark):
    rows = [(1, 1, *A), (1, 0, *U), (1, 1, *A), (None, 0, *U), (2, None, None, None)]
    got = conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == {1: [U, A], 2: [(None, None)]}


def test_plan_has_no_python(spark):
    plan = preference_completions(spark.createDataFrame([], PAIRS))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan

import hashlib
import random
import re
from itertools import product

from logtide.llm.turn_repair import END, apply_edits, cheapest_edits, faults, forward, repair_report, repaired

# Made-up turns: whole, cut off, empty and with a role that no conversation has.
TEXTS = ["All right.", "Is it?", "cut off", " \n", "Done! "]
ROLES = ["system", "user", "assistant", "tool", " "]


def tried_everything(turns):
    """The cheapest audit by trying all edits of every row, with up to two insertions between rows."""
    wrong, best = faults(turns), None
    gaps = ["", "I", "II"]
    for edits in product(*[[g + e for g in gaps for e in ("D" if w in ("blank", "duplicate") else "DKR")] for w in wrong], gaps):
        audit = "".join(edits)
        cost = sum({"D": 4, "I": 3, "R": 3, "K": 0}[e] for e in audit)
        cost += sum(3 for w, e in zip(wrong, edits) if w == "truncated" and e[-1] != "D")
        after = apply_edits(turns, audit)
        if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in after)):
            best = min(best or (cost, audit), (cost, audit))
    return best


def test_edits_equal_trying_everything():
    rnd = random.Random(3)
    for _ in range(250):
        turns = [(rnd.choice(ROLES[:3] if rnd.random() < 0.9 else ROLES), rnd.choice(TEXTS) + rnd.choice(["", "", "x."]))
                 for _ in range(rnd.randrange(5))]
        kinds = [*zip([r[0] for r, _ in turns], faults(turns)), END]
        assert (forward(kinds, "")["a"][0], cheapest_edits(kinds)) == tried_everything(turns), turns


def whole_paths(kinds):
    """The cheapest audit with a whole text of edits per state, as a plain table would keep it."""
    from logtide.llm.turn_repair import moves
    best = {"": (0, "")}
    for kind in kinds:
        found = {}
        for state, (cost, audit) in best.items():
            for after, (more, edits) in moves(kind)[state].items():
                found[after] = min(found.get(after, (1 << 60,)), (cost + more, audit + edits))
        best = found
    return best["a"][1]


def test_long_conversations_equal_a_plain_table():
    rnd = random.Random(4)
    for size in (7, 60, 3000):
        kinds = [(rnd.choice("suuaaat"), rnd.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(size)] + [END]
        assert cheapest_edits(kinds) == whole_paths(kinds)


def test_report(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "So what"),
        (2, 0, "user", "Hi."), (3, None, None, None), (None, 0, "user", "Why?"), (None, 1, "user", "Because."),
    ]
    frame = spark.createDataFrame([(*r, 0) for r in rows[::-1]], "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (1,), (9,), (None,)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(frame, ids).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (2, 0, 1, 1, 1, 8, "KKDD", digest("user:Hi.\nassistant:Yes.")),
        2: (0, 0, 0, 0, 0, 3, "KI", digest("user:Hi.\nassistant:")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 1, 3, "KR", digest("user:Why?\nassistant:Because.")),
    }
    assert repaired(frame.limit(0)).collect() == []


def test_very_long_texts(spark):
    long = "word " * 500_000 + "end."
    frame = spark.createDataFrame([(1, 0, "user", long), (1, 1, "assistant", long)], "conv_id long, turn long, role string, text string")
    row = repaired(frame).collect()[0]
    assert row["audit"] == "KK" and [t["text"] for t in row["turns"]] == [long, long]

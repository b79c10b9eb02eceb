"""Spark's rating-line parse equals a plain-Python statement of the rules on
random lines built from an adversarial alphabet (made up for the test)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from halfstar.sources import rating_lines as rl

HALF_STARS = {k / 2 for k in range(1, 11)}
ALPHABET = "0123456789::.,-+ \r\tae"


def reason_of(line: str):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "empty_line", None
    f = text.split("::")
    if len(f) != 4:
        return "field_count", None
    f = [x.strip(" ") for x in f]
    ints = []
    for x, why in ((f[0], "bad_user_id"), (f[1], "bad_item_id")):
        if not re.fullmatch(r"[+-]?[0-9]+", x) or not -2**63 <= int(x) < 2**63:
            return why, None
        ints.append(int(x))
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", f[2]):
        return "bad_rating", None
    if float(f[2]) not in HALF_STARS:
        return "rating_off_scale", None
    if not re.fullmatch(r"[0-9]{1,10}", f[3]):
        return "bad_timestamp", None
    return None, (ints[0], ints[1], float(f[2]), int(f[3]))


fields = st.text(alphabet=ALPHABET, max_size=6)
lines = st.one_of(
    st.text(alphabet=ALPHABET, max_size=30),
    st.builds(lambda a, b, c, d, cr: "::".join([a, b, c, d]) + ("\r" if cr else ""),
              fields, fields, st.sampled_from(["4", "4.0", "0.5", "5.", ".5", "+3", "3.25", "10", " 2 "]) | fields,
              st.from_regex(r"[0-9]{1,12}", fullmatch=True) | fields, st.booleans()))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=150, max_size=150))
def test_parse_matches_plain_rules(spark, batch):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(batch)],
                               "file_name string, line_no long, line string")
    got = {r.line_no: r for r in rl.parse_lines(df, "file_name", "line_no").collect()}
    for i, line in enumerate(batch):
        why, parsed = reason_of(line)
        assert got[i].reason == why, repr(line)
        if parsed:
            r = got[i]
            assert (r.user_id, r.item_id, r.rating) == parsed[:3], repr(line)

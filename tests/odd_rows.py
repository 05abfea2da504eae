"""Synthetic edge-case rows: nulls, blanks, unusual ids, malformed lines and events at boundary values."""

from itertools import pairwise

from tests.support import at, event

_MINUTES_PER_DAY = 24 * 60
_MICROSECOND_IN_MINUTES = 1 / 60_000_000

_LINKS = [
    *[
        (None, None),
        (None, "x:card"),
        ("lost:user", None),
        ("", "x:card"),
        ("lost:user", ""),
    ],
    *[
        ("ada:user", "1:card"),
        ("ada:user", "1:card"),
        ("bob:user", "1:bank"),
        ("1:card", "ada:user"),
    ],
    *[
        ("self:user", "self:user"),
        ("loop:card", "loop:card"),
        ("ada:user", "cy:user"),
        ("cy:user", "ada:user"),
    ],
    *[
        ("only:card", "only:bank"),
        ("x:superuser", "untyped"),
        ("di:user", "untyped"),
        ("di:user", "empty:"),
    ],
    *[
        ("ed:user", ":card"),
        ("flo:user", "- :card"),
        ("ed:user", "a:b:c"),
        ("flo:user", "a:b:c"),
        ("ed:user", " "),
    ],
    *[
        ("gil:user", "Main St-1:POST"),
        ("hal:user", "mainst1:post"),
        ("gil:user", "Ä:post"),
        ("ida:user", "ä:post"),
    ],
    *[
        ("jo:user", "\U0001f600:mail"),
        ("jo:user", "～:mail"),
        ("kim:user", "\U0001f600a:mail"),
        ("jo:user", ":mail"),
    ],
    *[
        ("kim:user", "aab:mail"),
        ("kim:user", "ab:mail"),
        ("lu:user", "ba:mail"),
        ("lu:user", "Ab:mail"),
    ],
    *[
        ("mo:user", "bridge:post"),
        ("bridge:post", "far:post"),
        ("ned:user", "far:post"),
        ("mo:user", "<&\"'>\t:post"),
    ],
    *[
        (f"twin{n}:user", f"kit{k}:{attribute_type}")
        for n in range(3)
        for k, attribute_type in enumerate(("card", "bank", "device"))
    ],
]
_LINK_LINES = [
    *[
        "",
        ",",
        "solo",
        "a:user,",
        ",b:card",
        ",,c",
        "a:user;b:card",
        "user,attribute",
        "p:user,q:card,,",
    ],
    *[
        '"r:user","s, t:post"',
        " u:user , v:card ",
        "w:card,x:user",
        "y:user,y:user",
        "z:user,1:CARD",
    ],
    *[
        "new:user,1:card",
        "new:user,1:card",
        "new:user,ada:user",
        "new:user,1:bank",
        "lost:user,1:card",
    ],
]
_VERTEX_LINES = [
    "",
    "# note",
    " 7",
    "7 ",
    "+7",
    "7.0",
    "-",
    "007",
    "7",
    "-0",
    "٧",
    str(2**63),
    str(-(2**63)),
    "8 9",
]
_EDGE_LINES = [
    "7",
    "7  0",
    "7\t0",
    "7 0",
    "7 0 x",
    "0 7",
    "7 7",
    "7 99",
    f"0 {-(2**63)}",
    f"7 {2**63}",
    " 7 0",
]
_EVENTS = [
    # Invalid rows, and an out-of-order remove that arrives before its add.
    *[
        event(1, None, "k:card", "add", 5),
        event(2, "ev:user", "", "add", 5),
        event(3, "ev:user", "k:card", None, 5),
    ],
    *[
        event(4, "ev:user", "k:card", "verify", 5),
        (5, "ev:user", "timeless:card", "add", None, at(5)),
    ],
    *[
        event(6, "ev:user", "k:card", "add", 10, delay=60 * _MINUTES_PER_DAY),
        event(7, "ev:user", "k:card", "remove", 20),
    ],
    # Tied timestamps, a replayed event, and a link removal that splits a ring.
    *[
        event(9, "ada:user", "1:card", "add", 30),
        event(8, "ada:user", "1:card", "remove", 30),
    ],
    *[
        event(9, "ada:user", "1:card", "add", 30),
        event(10, "bridge:post", "far:post", "remove", 31),
    ],
    # Gaps and delays exactly at a threshold, or one microsecond past it.
    *[
        event(11, "gap:user", "g:card", "add", 360),
        event(12, "gap:user", "g:card", "remove", 390),
    ],
    *[
        event(13, "gap:user", "h:card", "add", 420 + _MICROSECOND_IN_MINUTES),
        event(14, "next:user", "g:card", "add", 390 + _MINUTES_PER_DAY),
    ],
    *[
        event(
            15,
            "late:user",
            "g:card",
            "add",
            390 + _MINUTES_PER_DAY + _MICROSECOND_IN_MINUTES,
        ),
        event(16, "day:user", "g:card", "add", 360 + _MINUTES_PER_DAY),
    ],
    *[
        event(17, "on:user", "h:card", "add", 400, _MINUTES_PER_DAY),
        event(
            18,
            "off:user",
            "h:card",
            "add",
            400,
            _MINUTES_PER_DAY + _MICROSECOND_IN_MINUTES,
        ),
    ],
    *[
        event(
            19,
            "clock:user",
            "h:card",
            "add",
            400 * _MINUTES_PER_DAY,
            -399 * _MINUTES_PER_DAY,
        ),
        event(20, "out:user", "1:card", "add", 50),
    ],
]

EDGE_CASE_ROWS = {
    "identity_links": _LINKS,
    "link_lines": [
        (line_number, "odd fïle [1].csv", line)
        for line_number, line in enumerate(_LINK_LINES)
    ],
    "link_events": _EVENTS,
    "fraud_reports": [
        *[
            (1, "ada:user", "fraud", at(0)),
            (2, "ada:user", "cleared", None),
            (3, "cy:user", "cleared", at(0)),
        ],
        *[
            (4, None, "fraud", at(0)),
            (5, "nobody:user", "fraud", at(0)),
            (6, "bob:user", None, at(0)),
        ],
        *[
            (7, "self:user", "fraud", at(0)),
            (8, "only:card", "fraud", at(0)),
            (9, "mo:user", "fraud", None),
        ],
    ],
    "ignored_ids": [
        (None, None),
        ("a:b:c", "twice"),
        ("a:b:c", None),
        ("hal:user", None),
        ("", "blank"),
    ],
    "attribute_types": [("device", "free to follow", 0)],
    "graph_vertices": [
        (None,),
        (1,),
        (-(2**63),),
        (2**63 - 1,),
        *((vertex_id,) for vertex_id in range(1, 15)),
    ],
    "graph_edges": [
        (None, 1),
        (1, None),
        (1, 1),
        (2, 1),
        (14, 77),
        (77, -(2**63)),
        *pairwise(range(1, 15)),
        (1, 2),
    ],
    "graph_lines": [
        *(
            (line_number, "vertices", line)
            for line_number, line in enumerate(_VERTEX_LINES)
        ),
        *(
            (line_number, "edges", line)
            for line_number, line in enumerate(_EDGE_LINES, 100)
        ),
    ],
    "documents": [(-1, None), (-2, ""), (-3, "Größe İstanbul 5K snake_case I-i")],
}

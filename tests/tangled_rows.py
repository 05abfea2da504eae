"""Synthetic warehouse tables with low-cardinality ids and timestamps, to force every kind of collision."""

from __future__ import annotations

import random

from tests.support import at

_MINUTES_PER_DAY = 24 * 60


def generate_random_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    users = [f"u{n}:user" for n in range(60)] + ["x:superuser", "user"]
    suffixes = [":mail", ":mail", ":card", ":post", ":Post", ":", "", ":bank:x"]
    attributes = [
        "".join(rng.choices("aAb -é", k=rng.randint(0, 3))) + rng.choice(suffixes)
        for _ in range(260)
    ]

    def sample_endpoint(preferred_ids: list[str]) -> str | None:
        pool = rng.choices(
            [preferred_ids, preferred_ids[:5], users + attributes, [None, ""]],
            [70, 20, 6, 4],
        )[0]
        return rng.choice(pool)

    def sample_link() -> tuple:
        return sample_endpoint(users), sample_endpoint(attributes)

    def sample_vertex_id() -> int | None:
        return rng.choices(
            [rng.randint(-40, 40), rng.randint(0, 5), None], [80, 18, 2]
        )[0]

    links = [sample_link() for _ in range(190)]
    events = []
    for event_id in range(400):
        minute = 29 * _MINUTES_PER_DAY + 30 * rng.randrange(300)
        delay = rng.choices(
            [0, 30, _MINUTES_PER_DAY, _MINUTES_PER_DAY + 30, 9 * _MINUTES_PER_DAY, -30],
            [60, 15, 10, 5, 5, 5],
        )[0]
        endpoints = rng.choice(links[:40]) if rng.random() < 0.6 else sample_link()
        change_kind = rng.choices(["add", "remove", "verify", None], [50, 44, 3, 3])[0]
        events.append(
            (
                event_id,
                *endpoints,
                change_kind,
                None if rng.random() < 0.02 else at(minute),
                at(minute + delay),
            )
        )

    verdicts = ["fraud", "cleared", "cleared", None]
    lines = [",".join(endpoint or "" for endpoint in sample_link()) for _ in range(120)]
    return {
        "identity_links": links + rng.sample(links, 20),
        "link_lines": [
            (n, f"{n % 5}.csv", rng.choice(["", "new"]) + line)
            for n, line in enumerate(lines * 2)
        ],
        "link_events": events + rng.sample(events, 30),
        "fraud_reports": [
            (
                n,
                sample_endpoint(users),
                rng.choice(verdicts),
                at(3 * n * _MINUTES_PER_DAY),
            )
            for n in range(30)
        ],
        "ignored_ids": [
            (sample_endpoint(pool), None)
            for pool in (users, attributes)
            for _ in range(8)
        ],
        "attribute_types": [
            ("mail", "", 2),
            ("card", "", 1),
            ("post", "", 3),
            ("bank", "", -1),
            ("user", "", 1),
        ],
        "graph_vertices": [(sample_vertex_id(),) for _ in range(170)],
        "graph_edges": [(sample_vertex_id(), sample_vertex_id()) for _ in range(170)],
        "graph_lines": [
            *((n, "vertices", str(sample_vertex_id())) for n in range(170)),
            *(
                (n, "edges", f"{sample_vertex_id()} {sample_vertex_id()}")
                for n in range(170, 260)
            ),
        ],
        "documents": [(n, " ".join(rng.choices(attributes, k=9))) for n in range(20)],
    }

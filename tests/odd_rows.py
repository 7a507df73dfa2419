"""Small tables of edge-case values. All names, contacts and corrupted lines are synthetic test data."""

import json
import math
import random
import string
from datetime import UTC, datetime, timedelta

NAN, INF = math.nan, math.inf

NAMES = [
    *(
        None,
        "",
        " ",
        "a",
        "ab",
        "www.",
        "WWW.Wiki.example",
        "www.www.a.test.",
        " padded.example\t",
        "NA",
        "null",
    ),
    *(
        "İSTANBUL.example",
        "ΟΔΟΣ.example",
        "straße.test",
        "cafe\u0301.test",
        "雲橋.example",
        "😀😀😀.test",
        "\uffff.test",
    ),
    *(
        'quo"te,comma',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "line\nbreak",
        "two\r\nbreaks\r",
        "#hash",
        "\ufeffmark",
    ),
    *("<pad>", "x" * 253, "www.a\n", "nul\x00,\x00"),
]

TEXTS = [
    *NAMES,
    "[CLS] domain: a.example [SEP] MX: NA [SEP]",
    "[cls][MASK]in[PAD]side[UNK] [SEP",
    "zero\u200bwidth nul\x00byte form\x0cfeed next\x85line no\xa0break line\u2028separator \ufffd",
    "a+b=c $5 €5 «quoted» under_score ¿que? " + "ab" * 50 + " " + "ab" * 51,
]

# Raw JSON values as they might appear in an export.
SCALARS = [
    *(
        "null",
        "true",
        "false",
        "0",
        "-0",
        "0.0",
        "0e0",
        "17",
        "-3",
        "1.50",
        "1E3",
        "12345678901234567890123",
        "1e999",
    ),
    *(
        '""',
        '" "',
        '"\\u00a0\\t"',
        '"\\u001f"',
        '"NA"',
        '"None"',
        '"False"',
        '"true"',
        '"0"',
        '"17"',
        '"null"',
    ),
    *(
        '"[]"',
        '"{}"',
        '"{\\"a\\": 1}"',
        '" padded "',
        '"caf\\u00e9"',
        '"café"',
        '"\\ud83d\\ude00"',
        '"\uffff"',
    ),
    *(
        '"a\\/b"',
        '"quo\\"te\\\\"',
        '"line\\nbreak"',
        '"\u200b"',
        '"\u3000wide\u2003"',
        '"b.example"',
        '"B.example"',
    ),
]
KEYS = [
    '"z"',
    '"a"',
    '"A"',
    '"a.b"',
    '""',
    '" "',
    '"\\u00e9"',
    '"😀"',
    '"\uffff"',
    '"dns.x"',
    '"x`y"',
    '"_id"',
    '"1"',
]
DATES = [
    *(
        '"2024-02-29T23:59:59Z"',
        '"2023-02-29T00:00:00Z"',
        '"2024-01-01T00:00:00.123456Z"',
        '"2024-01-01"',
    ),
    *(
        '"2024-01-01T00:00:00.1234567Z"',
        '"0001-01-01T00:00:00Z"',
        '"0000-01-01T00:00:00Z"',
        '"2024-01-01T24:00:00Z"',
    ),
    *(
        '"2024-01-01T00:00:00Z\\n"',
        '"1582-10-10T00:00:00Z"',
        "1700000000000",
        '{"$numberLong": 5}',
    ),
    *[
        f'{{"$numberLong": "{text}"}}'
        for text in (
            "-86400001",
            "0",
            "253402300799999",
            "253402300800000",
            "1.5",
            " 7",
        )
    ],
]
NON_RECORD_LINES = [
    *(
        "",
        "  ",
        "\u00a0\u2003",
        "null",
        "17",
        '"text"',
        "[]",
        '[{"a": 1}]',
        " true ",
        "plain text",
        "{'a': 1}",
        "NaN",
    ),
    *(
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"b": 2}',
        '{"a": 1}, 5',
        '{"a": 1}]',
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
    ),
    *("\ufeff{}", "\u00a0{}", '{"a": "raw\ttab"}', "1 2", "[1", '"open', "\x00"),
]
EDGE_CASE_RECORDS = [
    *(
        "{}",
        " \t{}\r\n",
        '{"DNS": {"MX": {"a": 1}}, "RDAP": {"handle": "x"}}',
        '{"_idle": 1, "_id": {"$oid": "0"}}',
    ),
    '{"MX": "first", "dns": {"MX": {"later": 1}, "feed": 1, "mx": 2}, "rdap": {"MX": 3}, "rdap.MX": 4}',
    '{"rdap": {"a.b": "", "a": {"b": "filled"}, "entities": {"lone": [{"b": 1.0, "a": "é"}], "deep": {"er": 1}}}}',
    '{"rdap": ' + '{"d": ' * 40 + '"bottom"' + "}" * 41,
]


def tables():
    rng = random.Random(7)
    logs = run_logs(rng)
    return {
        "domain_lists": domain_lists(rng),
        **{
            f"{kind}_lines": generate_export_lines(rng, kind)
            for kind in ("dns", "rdap", "geo")
        },
        "training_texts": training_texts(rng),
        "stored_splits": [
            (rng.randrange(-20, 420), rng.choice(SPLIT_NAMES)) for _ in range(700)
        ],
        "model_outputs": model_outputs(rng),
        "token_attributions": token_attributions(rng),
        "run_logs": logs,
        "checkpoint_files": checkpoint_files(rng, sorted({row[0] for row in logs})),
        "subword_vocab": subword_vocab(),
        "cased_vocab": cased_vocab(),
        "job_configs": job_configs(),
    }


SPLIT_NAMES = [
    "train",
    "train",
    "train",
    "val",
    "val",
    "test",
    "Train",
    "",
    "a/b=c",
    "__HIVE_DEFAULT_PARTITION__",
]


def domain_lists(rng):
    feeds = [
        "benign_traffic",
        "benign_toplist",
        "dga",
        "dga",
        "dga",
        "malware",
        "phishing",
        "Dga",
        "",
        "a/b",
        "007",
    ]
    return [
        (row_id, rng.choice(feeds), rng.choice(NAMES), rng.choice(NAMES))
        for row_id in range(-5, 600)
    ]


def generate_export_lines(rng, kind):
    def make_array(make_item, max_length=3):
        return (
            "["
            + ", ".join(make_item() for _ in range(rng.randint(0, max_length)))
            + "]"
        )

    def make_value(depth=2):
        draw = rng.random() if depth else 1
        if draw < 0.15:
            return make_array(lambda: make_value(depth - 1))
        return make_object(depth - 1) if draw < 0.3 else rng.choice(SCALARS)

    def make_object(depth=1):
        return (
            "{"
            + ",".join(
                f"{key} : {make_value(depth)}"
                for key in rng.sample(KEYS, rng.randint(0, 3))
            )
            + "}"
        )

    def make_struct(fields, fill_rate=0.7):
        """Build a JSON object from a shuffled subset of fields, occasionally using values of arbitrary type."""
        names = [
            name
            for name in rng.sample(list(fields), len(fields))
            if rng.random() < fill_rate
        ]
        values = [
            fields[name]() if rng.random() < 0.8 else make_value() for name in names
        ]
        return (
            "{"
            + ", ".join(f'"{name}": {value}' for name, value in zip(names, values))
            + "}"
        )

    def struct_factory(*names):
        return lambda: make_struct(dict.fromkeys(names, make_value))

    def make_dns(fill_rate):
        host_fields = dict.fromkeys(
            ["MX", "NS"], lambda: rng.choice([make_object(), make_array(make_value)])
        )
        soa_fields = dict.fromkeys(
            ["SOA", "zone_SOA"],
            struct_factory("primary_ns", "resp_mailbox_dname", "serial"),
        )
        other_fields = dict.fromkeys(
            ["A", "TXT", "dnssec", "sources", "mx"], make_value
        )
        return make_struct(
            host_fields | soa_fields | other_fields | {"remarks": make_object},
            fill_rate,
        )

    def make_rdap(fill_rate):
        make_contact = struct_factory(
            "name",
            "type",
            "email",
            "url",
            "tel",
            "handle",
            "whois_server",
            "rir",
            "Name",
        )
        roles = [
            "abuse",
            "registrar",
            "registrant",
            "admin",
            "billing",
            "zone",
            f"role{rng.randrange(90)}",
        ]
        date_fields = ["registration_date", "last_changed_date", "expiration_date"]
        fields = {
            **dict.fromkeys(
                ["handle", "name", "whois_server", "url", "copyright_notice", "dnssec"],
                make_value,
            ),
            **dict.fromkeys(
                ["nameservers", "status", "description"], lambda: make_array(make_value)
            ),
            **dict.fromkeys(
                date_fields,
                lambda: make_struct({"$date": lambda: rng.choice(DATES)}, 1),
            ),
            "entities": lambda: make_struct(
                dict.fromkeys(
                    roles,
                    lambda: make_array(
                        lambda: rng.choice([make_contact, make_value])()
                    ),
                )
            ),
        }
        return make_struct(fields, fill_rate + 0.3)

    def make_geo(_):
        make_location = struct_factory(
            "country",
            "country_code",
            "region",
            "city",
            "timezone",
            "latitude",
            "longitude",
        )
        return make_array(
            lambda: (
                make_struct({"ip": make_value, "geo": make_location}, 0.9)
                if rng.random() < 0.8
                else make_value()
            ),
            6,
        )

    def make_record(fill_rate):
        make_body = {"dns": make_dns, "rdap": make_rdap, "geo": make_geo}[kind]
        name = json.dumps(rng.choice(NAMES), ensure_ascii=rng.random() < 0.5)
        return make_struct(
            {
                "domain_name": lambda: name,
                "ip_data" if kind == "geo" else kind: lambda: make_body(fill_rate),
            },
            0.95,
        )

    fill_rates = {
        "benign": 0.9,
        "malware": 0.42,
        "phishing": 0.45,
        "Benign": 0.1,
        "": 0.5,
    }
    lines = [
        (feed, line)
        for feed in fill_rates
        for line in NON_RECORD_LINES + EDGE_CASE_RECORDS
    ]
    lines += [
        (feed, make_record(fill_rate))
        for feed, fill_rate in fill_rates.items()
        for _ in range(int(250 * fill_rate))
    ]
    lines += rng.sample(lines, 30) + [("only/bad", line) for line in NON_RECORD_LINES]
    return [(3 * i - 50, feed, line) for i, (feed, line) in enumerate(lines)]


def training_texts(rng):
    datasets = [("dga", "domain")] * 3 + [
        ("malware", "domain"),
        ("malware", "geo"),
        ("phishing", "dns"),
    ]
    datasets += [
        ("malware", "tls"),
        ("dga", "dns"),
        ("dga", "Domain"),
        ("a/b c", "domain"),
        ("", ""),
    ]
    labels = [0, 0, 0, 1, 1, None, -1, 2]
    rows = [
        (row_id, *rng.choice(datasets), rng.choice(TEXTS), rng.choice(labels))
        for row_id in range(-10, 390)
    ]
    single_class_rows = [
        (390 + i, "phishing", "domain", "ab"[: i % 3], 1) for i in range(8)
    ]
    return [
        *rows,
        *single_class_rows,
        (2**62, "phishing", "rdap", "alone", 0),
        (399, "phishing", "geo", "unlabelled", None),
    ]


def model_outputs(rng):
    logits = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        0.5,
        0.5,
        -0.5,
        1.0,
        2.0,
        1000.0,
        -700.0,
        3e38,
        -3e38,
        1e-30,
    ]

    def make_row(model, labels, values):
        return (
            model,
            rng.randrange(-20, 420),
            rng.randrange(9),
            rng.choice(labels),
            *rng.choices(values, k=2),
        )

    return [
        *[make_row("odd", [0, 0, 1, 1, None, -1], logits) for _ in range(500)],
        *[
            make_row("smooth", [0, 1], [rng.gauss(0, 2) for _ in range(9)])
            for _ in range(900)
        ],
        *[
            make_row("crowded", [0, 1], [1 + step * 2**-23 for step in range(40)])
            for _ in range(500)
        ],
        *[make_row("tied", [0, 1], [1.0]) for _ in range(30)],
        *[make_row("one class", [1], logits) for _ in range(30)],
        *[make_row("", [None], logits) for _ in range(5)],
    ]


def token_attributions(rng):
    tokens = [
        None,
        "[CLS]",
        "[SEP]",
        "[UNK]",
        "[cls]",
        "",
        "##",
        "##.",
        ".",
        "_",
        "é",
        "雲",
        "😀",
        "²",
        "####a",
        "##b",
    ]
    tokens += [
        "Ab",
        "ab",
        "a",
        "##ab",
        *[first + second for first in "xyz" for second in "abcdefghijkl"],
    ]
    scores = [None, NAN, INF, 0.0, 0.25, -0.25, 0.5, -1.0, 3.0]

    def sample_or_none(values):
        return (
            None
            if rng.random() < 0.05
            else rng.choices(values, k=rng.choice([0, 1, 2, 9, 70, 70, 70]))
        )

    rows = [
        (
            row_id,
            rng.choice("mn"),
            *rng.choices([None, NAN, 0.0, 1.0, 900.0], k=2),
            sample_or_none(tokens),
            sample_or_none(scores),
        )
        for row_id in range(90)
    ]
    return [
        *rows,
        *rows[:10],
        (90, "single", 0.0, 1.0, ["a", ".", "b", "a"], [1.0, 1.0, -2.0, 1.0]),
    ]


def run_logs(rng):
    paths = [
        f"logs/domain/{task}_m{i}_training_logs_1.csv"
        for task in ("dga", "phish")
        for i in range(14)
    ]
    paths += [
        "logs/domain/phishing_m_1.csv",
        "logs/domain/dga_own-char_training_logs_.csv",
        "logs/.csv",
        "bare",
        "",
    ]
    paths += [
        "logs/domain/dga_a/b_training_logs_1.csv",
        "logs/domain/dga_own-char_1.csv\n",
        "../up_m.csv",
        "/abs.csv",
    ]
    paths += ["logs/dns/sp ace+%20é_m.csv", "logs/dns/_hidden.csv", "models/x_BEST.pt"]
    values = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        0.00005,
        0.03125,
        0.1,
        0.25,
        0.25,
        0.5,
        0.9999995,
        1e20,
        -1e-9,
    ]
    start = datetime(2026, 3, 29, 0, 59, 59, 999999, UTC)
    rows = [
        (
            path,
            rng.choice(['1,"2"', "007"]),
            epoch,
            *rng.choices(values, k=6),
            start + timedelta(minutes=epoch % 4),
        )
        for path in paths
        for epoch in rng.sample(range(1, 16), rng.choice([1, 1, 2, 6, 12]))
    ]
    rows += [
        ("logs/geo/long_m.csv", "1", epoch, *[1 - epoch / 9000] * 6, start)
        for epoch in range(-300, 3000, 100)
    ]
    rows += [
        ("logs/geo/old_m.csv", "1", 1, *[0.5] * 6, start.replace(year=1969)),
        *rng.sample(rows, 40),
    ]
    return rng.sample(rows, len(rows))


def checkpoint_files(rng, log_paths):
    def make_timing():
        field_values = (
            [False] * 4 + [True, None],
            [10, 10, 500, 0, -1, None],
            [0.5, 0.25, 3.0, 0.0, NAN, INF, None],
        )
        return (
            None
            if rng.random() < 0.1
            else dict(
                zip(["warmup", "samples", "seconds"], map(rng.choice, field_values))
            )
        )

    paths = {
        f"models/{path[5:-4]}_{stage}.pt"
        for path in log_paths
        for stage in ("BEST", "FINAL", "best")
    }
    sizes = [None, 0, 131072, 393216, 5243, 123456789012]
    return [
        (
            path,
            rng.choice(sizes),
            (
                None
                if rng.random() < 0.1
                else [make_timing() for _ in range(rng.randrange(9))]
            ),
        )
        for path in sorted(paths | {"models/x_BEST.pt"})
        if rng.random() < 0.9
    ]


def subword_vocab():
    characters = string.ascii_lowercase.replace("q", "") + string.digits + "οδσς"
    subwords = [
        *characters,
        "ab",
        "abab",
        "example",
        "exam",
        "test",
        "wiki",
        "domain",
        "nan",
    ]
    tokens = [
        "[UNK]",
        "[CLS]",
        "[SEP]",
        "[PAD]",
        "[MASK]",
        *".:[]_雲«",
        *subwords,
        *[f"##{subword}" for subword in subwords],
    ]
    return [
        (3 * i + (2**40 if token == "test" else 0), token)
        for i, token in enumerate(tokens)
    ]


def cased_vocab():
    tokens = [
        "N",
        "##A",
        "Wiki",
        "WWW",
        "##\u0301",
        "##\u00e9",
        *[token for _, token in subword_vocab()],
    ]
    return list(enumerate(tokens))


BASE_CONFIG = {
    "root": "store",
    "data": {
        "type": "domain",
        "path": "${root}/${task.task}.csv",
        "val_split": 0.2,
        "max_length": 99,
    },
    "task": {"task": "dga", "max_lengths": {"domain": 8, "geo": 12, "rdap": 12}},
    "model": {"name": "hub/small_one"},
    "train": {
        "batch_size": 16,
        "epochs": 2,
        "learning_rate": 4e-5,
        "patience": 3,
        "ckpt_monitor": "loss",
    },
}


def job_configs():
    overrides = [
        *(
            None,
            "{}",
            "null",
            "[]",
            "",
            "{} x",
            '{"task": "text"}',
            '{"train": null}',
            '{"root": {"a": "b"}}',
        ),
        '{"data": {"type": "geo", "val_split": 0.07}, "task": {"task": "malware"}, "train": {"ckpt_monitor": "f1"}}',
        '{"data": {"type": "rdap"}, "task": {"task": "phishing"}}',
        '{"data": {"type": "a.b"}, "task": {"max_lengths": {"a.b": 5}}}',
        '{"data": {"path": "$5 ${root}${root} ${open", "val_split": 1}, "root": "${task.task}\\\\1"}',
        '{"data": {"path": "${}", "val_split": "0.2"}}',
        '{"data": {"path": "${train.epochs}"}, "model": {"name": 5}}',
        '{"data": {"path": "", "val_split": 0}}',
        '{"train": {"epochs": 2.5, "batch_size": true, "patience": 3000000000, "learning_rate": 1}}',
        '{"train": {"epochs": 0, "batch_size": -1, "ckpt_monitor": "other"}, "seed": -5}',
        '{"task": {"task": "absent"}}',
    ]
    rows = [
        (job_id, "suite", json.dumps(BASE_CONFIG), override)
        for job_id, override in enumerate(overrides)
    ]
    return [
        *rows,
        (98, "suite", "5", json.dumps(BASE_CONFIG)),
        (99, "suite", '{"data": 5}', json.dumps(BASE_CONFIG)),
    ]

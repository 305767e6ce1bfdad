"""Synthetic edge-case and malformed payloads for tests."""

from tests.support import review_json

_COMMON_FIELDS = '"rating":4,"timeline":{"review_created_date":"2024-6-1 3:4:5"}'

EDGE_CASE_OBJECTS = [
    review_json(),
    review_json(id=7, customer_id=2**63 - 1, product_id=12, _index="elsewhere"),
    review_json(id=2**63, images=[{"full_path": "a"}, [{"full_path": 1}], None, []]),
    *(
        review_json(content=text)
        for text in ["", " ", None, "a  b", "a b  ", " a b", "a\r\nb"]
    ),
    *(
        review_json(content=text)
        for text in ["Rất TỐT,\x0bok 😡", "a\u00a0b c", 'x": "1 \\', "\0"]
    ),
    *(
        review_json(content=value)
        for value in [12, 5.0, True, [], {"b": 1, "a": ["é x y", 2.5]}]
    ),
    *(
        review_json(rating=value)
        for value in ["5", 4.5, 5.0, None, True, -1, 2**31, -(2**31), [5], {}]
    ),
    *(
        review_json(created=value)
        for value in [
            "",
            None,
            20240616,
            "2024-06-16",
            "2024-06-16T20:30:00",
            "2024-06-16 20:30:00.5",
            "2024-06-16 20:30:00\n",
            " 2024-06-16 20:30:00",
            "2024-006-16 20:30:00",
            "2024-02-30 00:00:00",
            "2024-06-16 24:00:00",
            "2024-06-16 20:30:60",
            "0000-01-01 00:00:00",
            "1582-10-10 00:00:00",
            "2024-03-10 02:30:00",
            "２０２４-06-16 20:30:00",
        ]
    ),
    review_json(timeline="yesterday"),
    review_json(timeline=[{"review_created_date": "2024-06-16 20:30:00"}]),
    f' \t{{ "content" : "padded all around" , {_COMMON_FIELDS} }}\r',
    f'{{"Content":"wrong case of key",{_COMMON_FIELDS}}}',
    f'{{"con\\u0074ent":"escaped key is fine",{_COMMON_FIELDS}}}',
    f'{{"content":"first","content":"the last one counts",{_COMMON_FIELDS}}}',
    f'{{"content":"first","content":[1, 2],{_COMMON_FIELDS}}}',
    f'{{"content":"rating turns to text",{_COMMON_FIELDS},"rating":"4"}}',
    f'{{"content":"timeline is taken back",{_COMMON_FIELDS},"timeline":0}}',
    '{"x":null,"a.b":1e3,"a":{"b":-0.5,"7":false},"":{"":"9"}}',
]

EMPTY_VALUES = [
    "{}",
    " { } ",
    "[]",
    "[ ]",
    '""',
    "0",
    "-0",
    "0.0",
    "-0.00E+7",
    "false",
    "null",
]

NON_OBJECT_VALUES = [
    "1",
    "0.01",
    '"0"',
    '" "',
    "true",
    "[0]",
    "[[]]",
    f"[{review_json()}]",
    '"{}"',
]

MALFORMED = [
    "",
    "  ",
    "{bad",
    "None",
    "01",
    "1,2",
    "1] [2",
    '{"a":1}]',
    '{"a":1},{"b":0}]',
    '{"a":1,}',
    '{"a":01}',
    '{"a":1.}',
    '{"a":NaN}',
    "{'a':1}",
    '{"a":"raw\ttab"}',
    '{"a":"\\q"}',
    '{"a":1} // note',
    "\x0c{}",
    review_json() + " x",
    review_json() + review_json(),
    review_json()[:-1],
    review_json()[:20],
]

EDGE_CASE_PAYLOADS = [*EDGE_CASE_OBJECTS, *EMPTY_VALUES, *NON_OBJECT_VALUES, *MALFORMED]

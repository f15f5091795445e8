"""Schema-valid edge-case rows. All names, numbers and malformed strings are synthetic."""

from datetime import date, datetime
from decimal import Decimal

_EARLY = datetime(2022, 1, 1, 9)
_LATE = datetime(2025, 12, 28, 9)
_LEAP = date(2000, 2, 29)
_BORN = date(1980, 5, 17)
_LARGE_ID = 2**62
_LONG_TEXT = "🙂" * 44 + "çãé"

_ACCOUNTS = [
    (
        -5,
        "Inês Vaz",
        "+77",
        "\tINES@Exemplo.test\xa0",
        _LEAP,
        "F",
        "Vau",
        " NORTE ",
        _EARLY,
    ),
    (-4, "Ines Vas", "077.9", "Sem Email", _LEAP, "nan", "Vau", None, _EARLY),
    (-3, "inês vaz ", "-77", "desconhecido", _LEAP, "", "Vau", "Marte", _EARLY),
    (0, "nan", "9223372036854775807", "N/A", _BORN, "n/a", "vau", None, _EARLY),
    (
        900001,
        _LONG_TEXT,
        "9223372036854775806",
        "",
        _BORN,
        "x" * 16,
        None,
        "sul",
        _EARLY,
    ),
    (
        900002,
        "N/A",
        "9223372036854775808",
        "ines@exemplo.test",
        _BORN,
        "M",
        "",
        "",
        _EARLY,
    ),
    (900003, "", "٧٧", " nan ", _BORN, "F", "Vau", "Sul", _EARLY),
    (
        900004,
        "Futuro Zé",
        "0.9",
        "ze@exemplo.test",
        date(2040, 1, 1),
        "M",
        "Foz",
        None,
        _EARLY,
    ),
    (
        900005,
        "Tardia Luz",
        "7e1",
        "tarde@exemplo.test",
        _BORN,
        "F",
        None,
        "Ilha",
        _LATE,
    ),
    (
        900006,
        "Enfim Nome",
        "9223372036854775807",
        "none",
        _BORN,
        "F",
        "Foz",
        None,
        _LATE,
    ),
    (_LARGE_ID, "Inês Vaz", "NaN", "none", _LEAP, "F", "Vau", "Norte", _EARLY),
]

_PRODUCTS = [
    (-1, "nan", "", "none", None, Decimal("0.00")),
    (0, _LONG_TEXT, "n/a", "*", "*", Decimal("-3.10")),
    (_LARGE_ID, "NAN", "Marca ", "Saldo", "Saldo", Decimal("99999999.99")),
]

_SALES = [
    (-2, date(202, 5, 5), Decimal("0.00"), -3, _EARLY),
    (-1, date(1899, 12, 31), Decimal("0.00"), -5, _EARLY),
    (0, date(1900, 1, 1), Decimal("-3.10"), -4, _EARLY),
    (900001, date(2025, 2, 28), Decimal("1.00"), -5, _EARLY),
    (900002, date(2025, 3, 1), Decimal("1.00"), _LARGE_ID, _EARLY),
    (900003, date(2025, 12, 20), Decimal("1.00"), 900004, _LATE),
    (900004, date(2025, 12, 27), Decimal("1.00"), 900005, _LATE),
    (900005, date(2025, 12, 27), Decimal("1.00"), 900003, _LATE),
    (900006, date(2025, 12, 31), Decimal("1.00"), 424242, _LATE),
    (900007, date(2026, 1, 1), Decimal("1.00"), 900001, _LATE),
    (900008, date(2025, 12, 30), Decimal("1.00"), 0, _LATE),
    (_LARGE_ID, date(2030, 12, 31), Decimal("99999999.99"), 900006, _EARLY),
]

_BASKETS = {sale[0]: [_LARGE_ID, 0, 0, -1] for sale in _SALES if sale[0] != 900008} | {
    900001: [424242, -1, 900100],
    424242: [0, 424243],
}
_ITEMS = [
    (-index, sale_id, product_id)
    for index, (sale_id, product_id) in enumerate(
        (sale_id, product_id)
        for sale_id, basket in _BASKETS.items()
        for product_id in basket
    )
]


def _make_store_row(
    line_id, product_ids, prices, labels=None, sale=900000, day="5-1-2024", **overrides
):
    customer = {
        "card": 900000,
        "first": " Rui",
        "last": None,
        "email": "rui@exemplo.test",
        "nif": "88",
        "born": "29-2-2000",
        "gender": "M",
        "municipality": "Foz",
        "district": None,
    }
    return (
        line_id,
        sale,
        day,
        *(customer | overrides).values(),
        product_ids,
        *[labels or product_ids] * 4,
        prices,
    )


_STORE_ROWS = [
    (-9, *[None] * 17),
    (-8, *[None] * 17),
    _make_store_row(
        -7, "[900100, 900100]", "[1.005, 1.015]", "['', \"d'Ouro, [None]\"]"
    ),
    _make_store_row(
        -6, "[900100, 900100]", "[1.005, 1.015]", "['', \"d'Ouro, [None]\"]"
    ),
    _make_store_row(
        -5, "\xa0[ ' 0.7 ' ,\n-1, ]", "['-0.005', 2.6750001,]", day=" 2023-12-31T23:59Z"
    ),
    _make_store_row(
        -4,
        "[900101]",
        "[None]",
        r"['a\'b\\c']",
        day="3/12/2020 x",
        card=900001,
        born=None,
    ),
    _make_store_row(
        -3, "[None, 'x', 0]", "[1, 2, 100000000000000000]", sale=900001, district="sul"
    ),
    _make_store_row(
        -2, "[0]", "[99999999999999999.994]", sale=900002, day="10-10-1582"
    ),
    _make_store_row(-1, "[9223372036854775808]", "['1e3']", sale=None),
    _make_store_row(0, "[1, 2", "(1, 2)", sale=900003, gender="", email=""),
    _make_store_row(900001, "[1, 2", "(1, 2)", sale=900003, gender="", email=None),
    _make_store_row(900002, "[0 0]", "[1]", sale=900004, day="5-1/2024"),
    _make_store_row(900003, "[0]", "[[1]]", sale=900005, nif="89", born="1980-05-17"),
    _make_store_row(
        900004, "[0]", "[1.]", sale=900006, day="29-02-2023", nif="89", email=None
    ),
    _make_store_row(
        900005, "[0]", "[+2]", "[]", sale=900001, day="1-1-0000", card=None
    ),
    _make_store_row(
        900006, "[0]", "[0]", sale=900007, nif="9223372036854775807", card=900002
    ),
    _make_store_row(
        900007, "[-1]", "[5]", sale=900008, nif=None, email="x", first="\t", card=900003
    ),
    _make_store_row(
        _LARGE_ID, "[,]", "[]", sale=900009, municipality="foz", day="2024-01-05\t10:00"
    ),
]

_REVIEWS = [
    ("", None, None, None, None, None, _EARLY),
    ("-1", "INES@exemplo.test", 0, "1900-01-01", "", "5.9", _EARLY),
    (
        "-2",
        "rui@exemplo.test",
        -1,
        "31/12/2999",
        "jamais supimpa, assaz supimpa",
        " +1 ",
        _EARLY,
    ),
    (
        "-3",
        "rui@exemplo.test",
        _LARGE_ID,
        "2025-12-26",
        "supimpa\xa0reles ½ Ⅷ _x_ ٣a",
        "2",
        _LATE,
    ),
    (
        "-4",
        "ze@exemplo.test",
        0,
        "2025-12-20",
        "ASSAZ reles!! pós-venda écra",
        "1",
        _LATE,
    ),
    ("-5", "tarde@exemplo.test", 0, "2024-02-30", "su2pimpa\nassaz", "4,5", _EARLY),
    (
        "-6",
        "tarde@exemplo.test",
        0,
        "27-12-2025",
        "jamais " * 3000 + "reles",
        "3",
        _LATE,
    ),
    (
        "-7",
        "sem email",
        424242,
        "2025-06-01",
        "<b>reles</b>🙂𝒜𝒜𝒜",
        "4294967297",
        _EARLY,
    ),
    ("￿", "novo@exemplo.test", 0, "2025-06-01", "assaz assaz assaz", "0.9", _EARLY),
    ("🙂", "novo@exemplo.test", None, "2025-06-01", "n/a", "2", _EARLY),
]

_MORNING = datetime(2025, 2, 28, 8)
_EVENING = datetime(2025, 2, 28, 20)
_CUSTOMER_UPDATES = [
    (-3, -5, _EVENING, "77", "ines@exemplo.test", None, "Sul"),
    (-3, -5, _EVENING, "77", "ines@exemplo.test", None, "Sul"),
    (-2, None, _MORNING, "78", None, None, "Sul"),
    (-1, 424242, _MORNING, None, None, None, "Sul"),
    (0, 424242, None, "x", "nan", None, None),
    (900001, -5, _MORNING, "79", "ze@exemplo.test", None, "Ilha"),
    (900002, -5, datetime(2023, 1, 1), None, None, "Foz", None),
    (900003, -4, datetime(1900, 1, 1, 5), "77", None, None, "Ilha"),
    (900004, 0, _MORNING, "77", None, None, "Ilha"),
    (_LARGE_ID, 0, _MORNING, "77", None, None, "Norte"),
]

_SUPERB = Decimal("0.90")
_POOR = Decimal("-0.90")
_VERY = Decimal("1.55")

ROWS = {
    "clientes": _ACCOUNTS,
    "produtos": _PRODUCTS,
    "vendas": _SALES,
    "venda_produto": _ITEMS,
    "vendas_fisicas": _STORE_ROWS,
    "reviews": _REVIEWS,
    "clientes_alteracoes": _CUSTOMER_UPDATES,
    "geografia": [
        (-3, "Vau", "SUL"),
        (9001, "Vau", "Norte"),
        (9002, "Foz", "Sul"),
        (9003, "Cais", "Ilha"),
    ],
    "stop_words": [("jamais",), ("jamais",)],
    "polarity_lexicon": [
        ("supimpa", _SUPERB, None, False, Decimal("3.10")),
        ("reles", _POOR, None, False, None),
        ("assaz", Decimal("0.01"), _VERY, False, Decimal("-0.10")),
        ("jamais", None, _VERY, True, None),
    ],
    "emotion_lexicon": [("reles", "Ânsia"), ("reles", "Ânsia"), ("reles", "zanga")],
}

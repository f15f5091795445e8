"""A shop dataset small enough to verify by hand. All personal data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

AS_OF = date(2024, 2, 1)
ARRIVED_AT = datetime(2024, 1, 1)

_ANA, _RUI = date(1990, 5, 1), date(1980, 1, 15)
_CUSTOMER_LEO = (
    8,
    "Leo",
    "Mota",
    "leo@example.com",
    "555555555",
    "20-07-1995",
    "M",
    "Tomar",
    None,
)
_CABLE_BASKET = ("[30]", "['Cable']", "['Zed']", "['IO']", "['USB']", "[5.0]")
_MOUSE_BASKET = tuple(
    str([value] * 2) for value in (20, "Mouse", "Zed", "IO", "USB", 18.5)
)

ROWS = {
    "clientes": [
        (
            1,
            "Ana Silva",
            "111111111",
            " ANA@Example.com ",
            _ANA,
            "F",
            "Fafe",
            " braga ",
            ARRIVED_AT,
        ),
        (
            2,
            "Ana S.",
            "111111111",
            "ana2@example.com",
            _ANA,
            "F",
            "Maia",
            "Porto",
            ARRIVED_AT,
        ),
        (
            3,
            "Rui Costa",
            "abc",
            "rui@example.com",
            _RUI,
            "M",
            "Almada",
            None,
            ARRIVED_AT,
        ),
        (
            4,
            "Rui C.",
            "222222222",
            "rui@example.com",
            _RUI,
            "M",
            "Almada",
            "Setúbal",
            ARRIVED_AT,
        ),
        (5, "", "333333333", "n/a", date(1975, 3, 3), "F", "Faro", "Faro", ARRIVED_AT),
        (6, "Eva Lima", "0", "n/a", date(2000, 12, 31), "", None, "Narnia", ARRIVED_AT),
    ],
    "produtos": [
        (10, "Laptop", "Acme", "PC", "Portable", Decimal("999.99")),
        (20, "Mouse", None, None, None, Decimal("19.90")),
    ],
    "vendas": [
        (100, date(2024, 1, 15), Decimal("1039.79"), 1, ARRIVED_AT),
        (101, date(2024, 1, 16), Decimal("19.90"), 2, ARRIVED_AT),
        (102, date(2024, 1, 16), Decimal("999.99"), 6, ARRIVED_AT),
        (103, date(2024, 2, 1), Decimal("999.99"), 3, ARRIVED_AT),
    ],
    "venda_produto": [
        (1, 100, 10),
        (2, 100, 20),
        (3, 100, 20),
        (4, 101, 20),
        (5, 102, 10),
        (6, 103, 10),
    ],
    "vendas_fisicas": [
        (
            1,
            900,
            "13-01-2024",
            7,
            "Ana",
            "S",
            None,
            "111111111",
            None,
            "F",
            None,
            "Braga",
            *_MOUSE_BASKET,
        ),
        (2, 901, "14-01-2024", *_CUSTOMER_LEO, *_CABLE_BASKET),
        (3, 902, "31-02-2024", *_CUSTOMER_LEO, *_CABLE_BASKET),
        (
            4,
            903,
            "14-01-2024",
            9,
            "Ivo",
            None,
            None,
            None,
            None,
            "M",
            "Maia",
            "Porto",
            *_CABLE_BASKET,
        ),
    ],
    "reviews": [
        (
            "r1",
            "ana2@example.com",
            10,
            "2024-01-20",
            "Bateria boa, bateria rápida!",
            "5",
            ARRIVED_AT,
        ),
        ("r2", "leo@example.com", 30, "2024-01-21", "Não boa", "4.7", ARRIVED_AT),
        ("r3", "nobody@example.com", 10, "2024-01-22", None, "3", ARRIVED_AT),
        ("r4", "rui@example.com", 20, "2024-01-23", "ok", "6", ARRIVED_AT),
    ],
    "clientes_alteracoes": [
        (1, 2, datetime(2024, 3, 1, 9), "111111111", "ana2@example.com", None, "Porto"),
        (2, 1, datetime(2024, 6, 1, 9), "111111111", "ana@example.com", None, "Faro"),
        (3, 6, datetime(2024, 6, 2, 9), "x", "nan", None, None),
        (4, 6, datetime(2024, 6, 3, 9), "222222222", "eva@example.com", None, None),
        (5, 6, datetime(2024, 6, 4, 9), None, None, None, None),
    ],
    "geografia": [
        (1, "Fafe", "Braga"),
        (2, "Maia", "Porto"),
        (3, "Almada", "Lisboa"),
        (4, "Almada", "Setúbal"),
        (5, "Faro", "Faro"),
        (6, "Tomar", "Santarém"),
    ],
    "stop_words": [("não",)],
    "polarity_lexicon": [
        ("boa", Decimal("0.70"), None, False, Decimal("1.90")),
        ("não", None, None, True, None),
    ],
}

"""Hand-written sample logs; every line is made up for the tests."""

CATALOG = [
    ("alpha", "alpha", "shared"),
    ("alpha-long", "alpha", "shared"),
    ("beta", "beta", "owned"),
    ("beta-pub", "beta-pub", "shared"),
    ("gamma-1", "gamma", "owned"),
    ("zero", "zero", "shared"),
    ("nocls", "alpha", None),
]

Q_2501 = "\n".join(
    [
        "1735689900 alpha 0.5 40 0 60 100 0 0",
        "1735689600 alpha 0.5 60 0 60 120 0 0",
        "1735689600   alpha-long   0.5 20 0 30 50 0 0",
        "1735689600 beta -NA- 10 0 30 40 0 0",
        "1735689600 beta-pub 0.1 6 0 34 40 0 0",
        "1735689600 gamma-1 0.1 7 0 9 16 0 0",
        "1735689600 unknown 0.1 99 0 1 100 0 0",
        "1735776000 alpha 0.5 30",
        "1735776300 alpha 0.5 -NA- 0 50 100 0 0",
        "1735862400 zero 0.0 5 0 0 0 0 0",
        "1735862400 beta 0.2 8 0 32 40 0 0 extra",
        "-NA- alpha 0.5 1 0 99 100 0 0",
        "300 alpha 0.5 1 0 99 100 0 0",
        "1738368000 alpha 0.5 10 0 90 100 0 0",
    ]
)

Q_2502 = "1738368300 alpha 0.5 30 0 70 100 0 0"

H_2501 = "\n".join(
    [
        "1735689600    alpha BIP 0/9/16",
        "1735689600 HOSTNAME ARCH NCPU LOAD MEMTOT MEMUSE",
        "1735689600 n1 linux-x64 16 3.1 64.0G 8.0G",
        "1735689600    alpha BIP 0/4/16",
        "1735689600    alpha-long BIP 0/2/8 d",
        "1735689600 n2 linux-x64 - - 64.0G -",
        "1735689600    alpha BIP 0/1/16 au",
        "1735689600 n3 linux-x64 32 0.0 128.0G 1.0G",
        "1735689600 n4 linux-arm64 8 1.0 32.0G 2.0G",
        "1735689600    beta BIP 0/3/8",
        "1735689900 n1 linux-x64 16 9.0 64.0G 9.0G",
        "1735689900    alpha BP 0/12/16",
        "1735689900    nocls BIP 0/1/4x",
        "1735690200    alpha BIP 0/5/16",
        "  1735689900    alpha BIP 0/2/16",
        "1735690200 beta BIP 0/7/8",
        "1735690200 n5 linux-x64 4 0.0 16.0G 1.0G",
        "1735690200 n5 linux-x64 4 0.0 16.0G 1.0G",
    ]
)

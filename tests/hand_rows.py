"""A hand-sized protein table, shared by several tests."""

# The hand-sized table: entry_name, entry, organism, sequence, ec_number, interpro.
# Names and genes are made up; None stands for an empty field.
HAND_ROWS = [
    ("e01", "K1", "Mouse", "ACDE", "1.1.1.1", "IPR1;IPR2;IPR3;IPR4;"),
    ("e02", "K2", "Mouse", "ACDEF", "2.7.1.1", "IPR1;IPR2;IPR3;"),
    ("e03", "U1", "Mouse", "ACD", None, "IPR1;IPR2;IPR3;IPR4;"),
    ("e04", "U2", "Human", "AC", None, "IPR1;IPR2;"),
    ("e05", "U3", "Human", "ACX", None, "IPR8;IPR9;"),
    ("e06", "K3", "Human", "MK", "3.1.1.1", "IPR9;IPR8;IPR8;PF1;"),
    ("e07", "U4", "Yeast", "MM", None, "IPR7;"),
    ("e08", "U5", "Yeast", None, None, "IPR1;IPR2;"),
    ("e09", "U6", "Yeast", "MK", None, None),
    ("e10", "K1", "Mouse", "ACDE", "1.1.1.1", "IPR1;IPR2;IPR3;IPR4;"),
]

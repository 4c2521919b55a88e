"""Generic DataFrame operators. They take column names as arguments and know no shop schema."""

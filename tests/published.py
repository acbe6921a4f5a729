"""Official Colombian statistics with known reference results from standard statistical packages."""

# National unemployment rate, May 2023 to February 2026.
UNEMPLOYMENT = [
    *(10.5, 9.3, 9.6, 9.3, 9.3, 9.2, 9.0, 10.0),
    *(12.7, 11.7, 11.3, 10.6, 10.3, 10.3, 9.9, 9.7, 9.1, 9.1, 8.2, 9.1),
    *(11.6, 10.3, 9.6, 8.8, 9.0, 8.6, 8.8, 8.6, 8.2, 8.2, 7.0, 8.0),
    *(10.9, 9.2),
]
FIRST_MONTH = {"year": 2023, "start": 4}

# Annual unemployment rate from an external source, 2015 to 2024.
YEARLY_UNEMPLOYMENT = [8.9, 9.2, 9.3, 9.7, 10.5, 15.9, 13.8, 11.2, 10.2, 9.8]

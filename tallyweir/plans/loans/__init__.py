"""Library loans: yearly rankings of the most borrowed films, books and music recordings."""

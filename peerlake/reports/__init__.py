"""The standard reports on points, progress, reviews and attendance.

Reports are functions from ``Tables`` to a DataFrame. Eight of them accept ``as_coded=True``, which
replaces the programme's documented rule with the looser legacy logic behind previously published
figures, so that old and new numbers can be reconciled.
"""

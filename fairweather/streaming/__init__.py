"""Result tables maintained incrementally with Structured Streaming.

No watermarks are used, because reports can arrive years late and must still be included. State size is bounded by
the number of stations and calendar dates, not by the number of reports.
"""

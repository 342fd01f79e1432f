"""Models fitted on candles, order books and trades."""

"""Generic DataFrame operators that contain no billing logic and stay parallel under heavy key skew."""

SELECT * FROM worked_shifts

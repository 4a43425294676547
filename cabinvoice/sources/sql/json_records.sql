SELECT judgement_id,
       to_json(struct_pack(worker_id, airline, country, airline_sentiment, negativereason))::VARCHAR
           AS record
FROM feedback

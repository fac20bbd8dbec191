SELECT * FROM message_log WHERE topic = 'markets'
